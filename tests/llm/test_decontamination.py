"""Tests that winnowing finds the same contaminated words as a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from gatebook.llm import decontamination, frames
from gatebook.llm.decontamination import find_contamination
from gatebook.llm.queries import benchmark_overlap, read_table
from tests.llm.support import collect_by_key, make_documents, table

CONFLICTING_COLUMNS = ["row", "marks", "fingerprint", "n_hit", "start"]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(rows, items, window=10):
    """Yield (doc_id, word count, matched positions, matched item IDs) for each document."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            windows[tuple(words[start : start + window])].add(item_id)
    sizes = set(map(len, windows))
    for doc_id, text in rows:
        words = split_words(text)
        positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := windows.get(tuple(words[start : start + size])):
                    positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), tuple(sorted(positions)), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def assert_matches_brute_force(spark, rows, items, **settings):
    benchmark = table(
        spark, items, "item_id long, text string", [*CONFLICTING_COLUMNS, "doc_id"]
    )
    actual = Counter()
    corpus = make_documents(spark, rows, CONFLICTING_COLUMNS)
    for row in find_contamination(corpus, benchmark, **settings).collect():
        positions = tuple(
            pos for start, stop in row.spans for pos in range(start, stop)
        )
        assert row.n_hit == len(positions)
        actual[row.doc_id, row.n_words, positions, tuple(row.item_ids)] += 1
    assert actual == Counter(
        brute_force_matches(rows, items, settings.get("window", 10))
    )


@pytest.mark.parametrize("window, gram", [(10, 6), (10, 10), (7, 1)])
def test_handles_ties_and_overlaps_with_two_word_vocabulary(spark, window, gram):
    rng = random.Random(window + gram)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(150)]
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(6, 20)))) for n in range(12)
    ]
    assert_matches_brute_force(spark, rows, items, window=window, gram=gram)


@pytest.mark.parametrize("broadcast_values", [0, frames.BROADCAST_VALUES])
def test_edge_case_rows(spark, monkeypatch, broadcast_values):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", broadcast_values)
    passage = "One two three four five six seven eight nine tén eleven"
    items = [
        (10, passage),
        (10, passage),
        (9, passage),
        (2, "Lone"),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        (1, passage.replace(" ", "-_\n")),
        (1, passage.replace(" ", "-_\n")),
        (1, "same id, other text"),
        (2, passage.upper()),
        (None, "a LONE word without a name"),
        (3, None),
        (4, ""),
        (5, "filler " * 200_000 + passage),
        (6, "one two three four five"),
        (7, "six seven eight nine tén eleven"),
    ]
    assert_matches_brute_force(spark, rows, [*items, (None, "without a name")])


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    def make_question(topic):
        return f"{topic}: which one of the following statements is true about {topic}?"

    def look_up_and_count(*args, **kwargs):
        df = frames.look_up(*args, **kwargs)
        join_counts.append(df.count())
        return df

    join_counts = []
    monkeypatch.setattr(decontamination, "look_up", look_up_and_count)
    rows, items = (
        [(n, make_question(f"topic{n}")) for n in range(start, start + 500)]
        for start in (0, 498)
    )
    assert_matches_brute_force(spark, rows, items)
    assert max(join_counts) <= 2 * len(rows)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "some item")])
    assert_matches_brute_force(spark, [(1, "some text")], [])


def test_overlap_report_matches_brute_force_on_sample_data(spark, medium_data):
    rows = (
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    report = collect_by_key(benchmark_overlap(spark, medium_data), "doc_id")
    items = read_table(spark, medium_data, "benchmark").collect()
    assert len(report) == len(rows) and any(row.contaminated for row in report.values())
    for doc_id, n_words, positions, item_ids in brute_force_matches(rows, items):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert tuple(report[doc_id]) == (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            digest,
            bool(positions),
        )
