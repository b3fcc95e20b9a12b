"""Co-training learns from unlabelled documents. The low-quality texts are synthetic."""

import random

import numpy as np

from gatebook.llm.quality import CoTrainingConfig, score_quality
from gatebook.llm.queries import quality_scores, read_table
from tests.llm.support import collect_by_key, prose, table, make_vocabulary

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
WORDS = make_vocabulary()


def make_low_quality_text(rng, num_words):
    return " ".join(f"{word.upper()}$$$" for word in rng.choices(WORDS, k=num_words))


def test_co_training_improves_metadata_accuracy_on_unlabelled_sources(spark):
    rng, rows = random.Random(0), []
    for n in range(1500):
        words = WORDS if n % 2 else rng.sample(WORDS, 15)
        source = (
            f"{'good' if n % 2 else 'poor'}-{0 if n < 200 else rng.randrange(1, 4)}"
        )
        rows.append((n, prose(rng, words, 100), source, "en"))
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    labels_df = table(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)

    def compute_accuracy(rounds):
        scores_df = score_quality(
            docs_df, labels_df, settings=CoTrainingConfig(rounds=rounds)
        )
        unlabelled = scores_df.filter("doc_id >= 200").collect()
        return np.mean(
            [(row.metadata_score > 0.5) == row.doc_id % 2 for row in unlabelled]
        )

    assert compute_accuracy(0) < 0.75 and compute_accuracy(3) > 0.9


def test_scores_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            prose(rng, WORDS, 60) if n % 3 else make_low_quality_text(rng, 60),
            "a",
            "en",
        )
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (100, 1),
    ]
    edge_cases = [
        (100, None, "a", "en"),
        (101, " ", None, None),
        (102, make_low_quality_text(rng, 100_000), "a", None),
    ]
    edge_cases += [(None, prose(rng, WORDS, 60), None, "xx")] * 2
    conflicting_columns = ["content", "metadata", "tags", "label", "quality"]
    docs_df = table(spark, rows + edge_cases, DOCUMENTS_SCHEMA, conflicting_columns)
    scores = score_quality(
        docs_df, table(spark, labels, LABELS_SCHEMA, ["text", "label"])
    ).collect()
    score_by_id = {row.doc_id: row.score for row in scores}
    assert len(scores) == len(rows + edge_cases)
    assert (
        score_by_id[100] == score_by_id[101] == 0
        and score_by_id[102] < 0.5 < score_by_id[None]
    )


def test_empty_tables(spark):
    labels_df = table(spark, [], LABELS_SCHEMA)
    assert score_quality(table(spark, [], DOCUMENTS_SCHEMA), labels_df).count() == 0
    (row,) = score_quality(
        table(spark, [(1, "text", "a", "en")], DOCUMENTS_SCHEMA), labels_df, ()
    ).collect()
    assert row.score == 0.5


def test_held_out_metrics_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_key(
        quality_scores(spark, data_dir).filter("held_out"), "doc_id"
    )
    labels = [
        row
        for row in read_table(spark, data_dir, "labels").collect()
        if row.doc_id in scores
    ]
    assert (
        np.mean([scores[row.doc_id].predicted == row.quality for row in labels]) >= 0.97
    )
    assert (
        np.mean([(scores[row.doc_id].score - row.quality) ** 2 for row in labels])
        <= 0.025
    )
