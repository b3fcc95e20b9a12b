"""Each pipeline stage drops exactly the expected rows. All texts and insults are synthetic."""

import random

import pytest

from corpus_pipeline import STAGES, drop_toxic, drop_unidentified, run
from tests.llm.support import prose, table, make_vocabulary

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write the input tables and return their directory and the IDs each filter should drop."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    languages = {n: "de" if n % 3 == 1 else "en" for n in range(150)}
    texts = {
        n: prose(rng, make_vocabulary(language), 90)
        for n, language in languages.items()
    }
    benchmark_text = prose(rng, make_vocabulary(), 25)
    texts |= {n: f"{texts[n]} grubnik snarfle" for n in range(0, 100, 5)}
    texts |= {101: None, 102: "", 103: "12 34 56", 104: "совсем другой язык"}
    texts |= {
        111: texts[2],
        114: texts[3].upper() + " more",
        117: f"{texts[117]} {benchmark_text}",
    }
    texts |= {120: prose(rng, make_vocabulary(), 30_000)}
    languages |= {104: None, 121: None, 122: "de"}
    rows = [
        (n, text, languages[n], None if n % 7 else "site") for n, text in texts.items()
    ]
    rows += [rows[130], (None, texts[131], "en", "site")]
    tables = {
        "documents": table(
            spark, rows, DOCUMENTS_SCHEMA, ["score", "row", "count", "url", "language"]
        ),
        "labels": table(
            spark, [(n, int(n % 5 == 0)) for n in range(80)], "doc_id long, toxic int"
        ),
        "benchmark": table(spark, [(1, benchmark_text)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), [
        {None, *range(0, 100, 5)},
        {101, 102, 103, 104},
        {111, 114},
        {117},
    ]


def test_stages_individually_and_end_to_end(spark, corpus, tmp_path):
    data_dir, dropped_ids_by_stage = corpus
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), dropped_ids in zip(STAGES, dropped_ids_by_stage):
        expected = {row for row in docs_df.collect() if row.doc_id not in dropped_ids}
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.schema == input_df.schema and set(docs_df.collect()) == expected
    pieces = run(spark, data_dir).collect()
    packed_doc_ids = sorted(piece.doc_id for piece in pieces if piece.start == 0)
    assert packed_doc_ids == sorted(row.doc_id for row in expected)
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_drops_toxic_rows_without_join_or_shuffle(spark, corpus, capsys):
    texts = [
        "grubnik snarfle",
        prose(random.Random(1), make_vocabulary(), 300_000),
        "",
        None,
    ]
    rows = [(1, text, None, None) for text in texts]
    filtered_df = drop_toxic(spark, table(spark, rows, DOCUMENTS_SCHEMA), corpus[0])
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan
    assert list(map(tuple, filtered_df.collect())) == rows[1:]


def test_keeps_clean_documents_when_all_language_labels_are_null(spark, corpus):
    rows = [
        (1, prose(random.Random(1), make_vocabulary("de"), 40), None, None),
        (2, "?", None, None),
    ]
    filtered_df = drop_unidentified(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), corpus[0]
    )
    assert list(map(tuple, filtered_df.collect())) == rows[:1]


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_empty_input_produces_empty_output(spark, corpus, name):
    assert (
        dict(STAGES)[name](spark, table(spark, [], DOCUMENTS_SCHEMA), corpus[0]).count()
        == 0
    )
