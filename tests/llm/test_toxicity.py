"""The block-max index returns exact nearest neighbours, and k-NN voting detects toxic texts.

The insults are synthetic.
"""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatebook.llm.arrays import lengths_to_offsets
from gatebook.llm.block_max import BlockMaxIndex, SparseRows
from gatebook.llm.queries import held_out, read_table, toxicity_scores
from gatebook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    collect_by_key,
    make_documents,
    prose,
    table,
    make_vocabulary,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LABELLED_SCHEMA = "doc_id long, text string, toxic int"
INSULTS = ["grubnik", "snarfle", "blockwit", "mudlarker"]
CONFLICTING_COLUMNS = ["label", "score", "terms", "toxic"]


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        terms, matrix[rows, terms], lengths_to_offsets((matrix > 0).sum(axis=1))
    )


def random_vectors(rng, count):
    """Generate vectors with small integer weights, so dot products are exact and often tie."""
    matrix = rng.integers(1, 4, (count, 30)) * (rng.random((count, 30)) < 0.05)
    matrix[np.arange(count), rng.integers(30, size=count)] = 9
    return matrix.astype(float)


@pytest.fixture(scope="module")
def model(spark):
    rng, words = random.Random(0), make_vocabulary()
    insults = [" ".join(rng.choices(INSULTS, k=3 * (n % 5 == 0))) for n in range(300)]
    rows = [(n, f"{prose(rng, words, 80)} {insults[n]}") for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(302)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    docs_df = make_documents(
        spark, [*rows, rows[0], (301, None), (None, "")], CONFLICTING_COLUMNS
    )
    return fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA, ["text", "label"]))


@settings(deadline=None, max_examples=50)
@given(st.integers(0, 1 << 30), st.integers(0, 400), st.integers(1, 70))
def test_search_matches_full_scan(seed, size, k):
    rng = np.random.default_rng(seed)
    vectors = random_vectors(rng, size)
    queries = random_vectors(rng, 20)
    top_k, scores = BlockMaxIndex(to_sparse_rows(vectors), 30).search(
        to_sparse_rows(queries), k
    )
    dot_products = queries @ vectors.T
    assert np.array_equal(
        top_k, np.argsort(-dot_products, axis=1, kind="stable")[:, :k]
    )
    assert np.array_equal(scores, np.take_along_axis(dot_products, top_k, axis=1))


def test_search_prunes_most_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    index = BlockMaxIndex(to_sparse_rows(random_vectors(rng, 20_000)), 30)
    scored_blocks = []
    score_fn = index._block_scores
    monkeypatch.setattr(
        index,
        "_block_scores",
        lambda *args: scored_blocks.extend(args[1]) or score_fn(*args),
    )
    index.search(to_sparse_rows(random_vectors(rng, 100)), 10)
    assert len(scored_blocks) < 0.1 * 100 * index.blocks


def test_scores_edge_case_rows_using_only_full_text(spark, model):
    clean_text = prose(random.Random(1), make_vocabulary(), 100_000)
    toxic_rows = [(None, "You GRUBNIK, snarfles!"), *[(1, "blockwit mudlarkers")] * 2]
    toxic_rows.append((2, clean_text + " grubnik snarfle" * 1000))
    clean_rows = [(10, None), (15, ""), (20, clean_text), (25, "語 😀")]
    scores = score_toxicity(
        make_documents(spark, toxic_rows + clean_rows, CONFLICTING_COLUMNS), model
    ).collect()
    assert [row.doc_id for row in scores] == [
        doc_id for doc_id, _ in toxic_rows + clean_rows
    ]
    for row in scores[: len(toxic_rows)]:
        assert row.score > 0.7 and all(
            neighbour.example % 5 == 0 for neighbour in row.evidence
        )
    assert all(0 < row.score < 0.1 for row in scores[len(toxic_rows) :])


def test_empty_tables(spark, model):
    assert score_toxicity(make_documents(spark, []), model).count() == 0
    empty_model = fit_toxicity(
        make_documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    (row,) = score_toxicity(
        make_documents(spark, [(1, "grubnik")]), empty_model
    ).collect()
    assert row.score < 0.1 and row.evidence == []


def test_held_out_metrics_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_key(toxicity_scores(spark, data_dir), "doc_id")
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
        assert not any(scores[neighbour.example].held_out for neighbour in row.evidence)
    labels = read_table(spark, data_dir, "labels").collect()
    labels = [row for row in labels if scores[row.doc_id].held_out]
    y_true = np.array([row.toxic for row in labels])
    y_score = np.array([scores[row.doc_id].score for row in labels])
    assert y_true[y_score >= 0.7].mean() >= 0.97
    assert (y_score[y_true == 1] >= 0.7).mean() >= 0.88
    assert np.square(y_score - y_true).mean() <= 0.015


@pytest.mark.parametrize("edited", [False, True], ids=["exact", "near"])
def test_precision_and_recall_are_robust_to_heavily_duplicated_toxic_text(
    spark, data_root, edited
):
    data_dir = str(data_root / "sf0.1")
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels_df = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    original = docs_df.join(labels_df, "doc_id").filter("doc_id = 9203").first()
    assert original.toxic and len(original.text.split()) >= 1500
    ids_df = spark.range(-docs_df.count() // 2, 0).toDF("doc_id")
    suffix = F.format_string(" %d", "doc_id") if edited else F.lit("")
    duplicates_df = ids_df.withColumn("text", F.concat(F.lit(original.text), suffix))
    train_labels_df = labels_df.filter(~held_out()).union(
        ids_df.withColumn("toxic", F.lit(1))
    )
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df.union(duplicates_df), train_labels_df)
    )
    held_out_df = scores_df.join(labels_df.filter(held_out()), "doc_id").select(
        "toxic", "score"
    )
    y_true, y_score = np.array(held_out_df.collect()).T
    flagged_labels = y_true[y_score >= 0.7]
    assert flagged_labels.sum() / y_true.sum() >= 0.88
    assert flagged_labels.mean() >= 0.97


def test_duplicates_do_not_affect_terms_calibration_or_sample(spark):
    rng, words = random.Random(2), make_vocabulary()
    texts = [
        f"{prose(rng, words, 80)} {' '.join(INSULTS) * (n % 5 == 0)}"
        for n in range(100)
    ]
    rows = [(n, text, int(n % 5 == 0)) for n, text in enumerate(texts)]
    rows += [(100, f"{texts[1]} grubnik", 1), (101, None, 0)]
    duplicates = [rows[0]] * 200 + [
        (n, texts[0], int(n > 200)) for n in range(200, 400)
    ]
    duplicates += [(n, f"{texts[2]} {n}", 0) for n in range(400, 600)]
    duplicates += [(n, "", 0) for n in range(600, 800)]
    baseline, with_duplicates = (
        fit_toxicity(labelled_df, labelled_df, max_examples=len(rows))
        for labelled_df in (
            table(spark, data, LABELLED_SCHEMA) for data in (rows, rows + duplicates)
        )
    )
    assert len(with_duplicates.terms) == len(baseline.terms) > 0
    assert with_duplicates.example_ids.tolist() == baseline.example_ids.tolist()
    assert with_duplicates.toxic_shares.tolist() == baseline.toxic_shares.tolist()
    # Document frequencies include duplicates, so the votes used for calibration shift slightly.
    assert with_duplicates.calibration == pytest.approx(baseline.calibration, rel=0.05)
    assert with_duplicates.toxic_shares[
        with_duplicates.example_ids == 100
    ].tolist() == [1]
