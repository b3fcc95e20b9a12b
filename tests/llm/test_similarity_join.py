"""The similarity join matches a brute-force all-pairs comparison regardless of partitioning."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatebook.llm import frames, islands, similarity_join, voronoi
from gatebook.llm.queries import near_duplicate_groups, read_table
from gatebook.llm.shingles import ShingleSets
from gatebook.llm.similarity_join import find_jaccard_components
from tests.llm.support import make_documents, make_vocabulary

WORDS = make_vocabulary()


def shingles(text, size=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold_pct=75):
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        ):
            yield i, j


def brute_force_clusters(rows, size=5, threshold_pct=75):
    rows = [row for row in rows if row[0] is not None]
    shingle_sets = [shingles(text, size) for _, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    degrees = Counter()
    for edge in find_similar_pairs(shingle_sets, threshold_pct):
        degrees.update(edge)
        left, right = (components[rows[node][0]] for node in edge)
        if left is not right:
            left |= right
            components.update(dict.fromkeys(right, left))
    return Counter(
        (doc_id, len(shingle_sets[n]), min(components[doc_id]), degrees[n])
        for n, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


def generate_near_duplicate_corpus(rng):
    """Generate near-duplicates, a chain of cumulative edits, and templated and unrelated texts."""
    texts, base = [], rng.choices(WORDS, k=120)
    texts += [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(120)]
    for _ in range(90):
        base = apply_random_edits(rng, base, 2)
        texts.append(base)
    passages = [rng.choices(WORDS, k=30) for _ in range(5)]
    for _ in range(80):
        texts.append(
            sum(rng.sample(passages, 3), rng.choices(WORDS, k=rng.randrange(25)))
        )
    texts += [rng.choices(WORDS, k=rng.randrange(40)) for _ in range(60)]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


@settings(deadline=None, max_examples=40)
@given(st.integers(), st.sampled_from([30, 50, 75, 90, 100]), st.floats(0.3, 1))
def test_region_yields_each_edge_exactly_once(seed, threshold_pct, home_fraction):
    rng = random.Random(seed)
    texts = [text for text in generate_near_duplicate_corpus(rng)[:150] if text]
    is_home = np.array([rng.random() < home_fraction for _ in texts])
    shingle_sets = ShingleSets.of_texts(pa.array(texts), 5)
    edge_batches = voronoi.find_region_edges(
        shingle_sets, is_home, Fraction(threshold_pct, 100)
    )
    all_edges = find_similar_pairs(list(map(shingles, texts)), threshold_pct)
    expected = [(i, j) for i, j in all_edges if is_home[i] or is_home[j]]
    assert (
        sorted(
            tuple(sorted(edge)) for batch in edge_batches for edge in batch.T.tolist()
        )
        == expected
    )


def test_pivots_assign_distant_clusters_to_separate_partitions():
    rng = random.Random(1)
    bases = [rng.choices(WORDS, k=100) for _ in range(6)]
    texts = [
        " ".join(apply_random_edits(rng, base, 1)) for base in bases for _ in range(10)
    ]
    shingle_sets = ShingleSets.of_texts(pa.array(texts), 5)
    distances = voronoi.choose_pivots(shingle_sets, 0.25).distances(shingle_sets)
    partitions = voronoi.split(distances, np.ones(60, bool), 0.25)
    assert sorted(len(partition.rows) for partition in partitions) == [0, *[10] * 6]


@pytest.mark.parametrize("size, percent, capacity", [(5, 75, 3000), (2, 60, 8000)])
def test_large_regions_are_split_and_tiled(spark, monkeypatch, size, percent, capacity):
    monkeypatch.setattr(islands, "SAMPLED_SHARE", 0.2)
    split_calls = []
    original_split = similarity_join._split_regions
    monkeypatch.setattr(
        similarity_join,
        "_split_regions",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    rows = [
        (n * 7 - 500, text)
        for n, text in enumerate(generate_near_duplicate_corpus(random.Random(size)))
    ]
    result_df = find_jaccard_components(
        make_documents(spark, rows), size, percent / 100, capacity
    )
    assert collect_row_counts(result_df) == brute_force_clusters(rows, size, percent)
    assert split_calls


def test_dense_cluster_and_long_template_skip_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(5)
    count = 4000
    compared_row_counts = []
    base = rng.choices(WORDS, k=100)
    template = rng.choices(WORDS, k=100)
    texts = [[*base[: n % 100], f"new{n}", *base[n % 100 + 1 :]] for n in range(count)]
    texts += [[*template, *(f"own{n}-{k}" for k in range(20))] for n in range(count)]
    map_groups = similarity_join.map_groups

    def map_groups_spy(df, keys, *args):
        compared_row_counts.append(df.count() if "low" in keys else 0)
        return map_groups(df, keys, *args)

    monkeypatch.setattr(similarity_join, "map_groups", map_groups_spy)
    result_df = find_jaccard_components(
        make_documents(spark, list(enumerate(map(" ".join, texts))))
    )
    expected = [(n, 96, 0, count - 1) for n in range(count)]
    assert collect_row_counts(result_df) == Counter(
        expected + [(n, 116, n, 0) for n in range(count, 2 * count)]
    )
    assert not any(compared_row_counts)


def test_handles_edge_case_rows_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", 0)
    long_doc = random.Random(4).choices(WORDS, k=150_000)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \n"), (None, "one two")],
        *[
            (5, "One  TWO"),
            (6, "one\ttwo"),
            (6, "one\ttwo"),
            (7, "two one"),
            (8, "É"),
            (9, "é"),
        ],
        # A Jaccard similarity of 3/4 is exactly at the threshold and matches; 3/5 does not.
        *[
            (-(2**63), "a b c d e f g"),
            (2**63 - 1, "a b c d e f g h"),
            (12, "x y a b c d e f g"),
        ],
        *[
            (13, " ".join(long_doc)),
            (14, " ".join(long_doc[30_000:])),
            (15, " ".join(long_doc[:100_000])),
        ],
        *[(20, "one id has two texts"), (20, "two one"), (21, "one id has two texts")],
    ]
    docs_df = make_documents(
        spark, rows, ["fingerprint", "region", "copies", "n_shingles"]
    )
    assert collect_row_counts(
        find_jaccard_components(docs_df, capacity=50_000)
    ) == brute_force_clusters(rows)


def test_empty_table(spark):
    assert find_jaccard_components(make_documents(spark, [])).count() == 0


def test_matches_brute_force_on_sample_data(spark, medium_data):
    rows = (
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    assert collect_row_counts(
        near_duplicate_groups(spark, medium_data)
    ) == brute_force_clusters(rows)
