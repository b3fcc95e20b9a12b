"""Tests that each metadata signal resolves an ambiguous language without overriding a clear one.

All texts and URLs are synthetic.
"""

import random
import re
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from corpus_pipeline import drop_unidentified
from gatebook.llm import frames
from gatebook.llm.language import fit_languages, identify_languages
from gatebook.llm.queries import (
    documents_to_pages,
    held_out,
    read_table,
    text_languages,
)
from tests.llm.support import SYLLABLES, prose, table, make_vocabulary

PAGES_SCHEMA = "doc_id long, text string, declared string, url string"
AMBIGUOUS_TEXT = "ja"


def written(language, seed=0, length=60):
    return prose(random.Random(seed), make_vocabulary(language), length)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{written(lang, n)} {AMBIGUOUS_TEXT}", lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    rows += [(None, "en"), ("text", None), ("text", ""), (written("en"), "EN-gb")]
    return fit_languages(table(spark, rows, "text string, lang string", ["count"]))


@pytest.mark.parametrize("broadcast_values", [0, frames.BROADCAST_VALUES])
def test_page_metadata_resolves_ambiguous_text(
    spark, model, monkeypatch, broadcast_values
):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", broadcast_values)
    sites = {
        "de": "a.mixed.example",
        "fr": "b.mixed.example",
        "en": "www.other.example",
    }
    known_pages = [
        (0, written(lang, n), lang, f"{sites[lang]}/{n}")
        for lang in sites
        for n in range(40)
    ]
    known_pages += [(0, written("fr", n), None, "www.journal.co.uk") for n in range(40)]
    cases = [
        (AMBIGUOUS_TEXT, "fr-CA", "https://new.test/", "fr"),
        (AMBIGUOUS_TEXT, None, "https://example.de/x.fr", "de"),
        (AMBIGUOUS_TEXT, None, "HTTP://user@A.Mixed.example:80/new", "de"),
        (AMBIGUOUS_TEXT, "xx", "https://b.mixed.example/new", "fr"),
        (AMBIGUOUS_TEXT, None, "https://new.other.example/", "en"),
        (AMBIGUOUS_TEXT, None, "https://new.journal.co.uk/", "fr"),
        (written("en", 99), "de", "https://a.mixed.example/guest", "en"),
    ]
    pages = table(
        spark,
        known_pages + [(n, *case[:3]) for n, case in enumerate(cases, 1)],
        PAGES_SCHEMA,
    )
    predictions = sorted(
        identify_languages(pages, model).filter("doc_id > 0").collect()
    )
    assert [row.language for row in predictions] == [case[3] for case in cases]
    assert len({row.text_language for row in predictions[:-1]}) == 1
    assert all(0.5 < row.confidence <= 1 for row in predictions)


def test_edge_case_rows(spark, model):
    mostly_french = f"{written('en', length=2000)} {written('fr', length=100_000)}"
    texts = [None, "", "12 $$ 34", "совсем другой язык", mostly_french]
    rows = [(n, text, "en", None) for n, text in enumerate(texts)]
    rows += [(None, written("de"), None, "no address at all")] * 2
    pages = table(spark, rows, PAGES_SCHEMA, ["host", "fit", "language", "row", "keys"])
    predictions = (
        identify_languages(pages, model, keys=["doc_id", "host"])
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ("de", "en", "fr")
    assert [row.language for row in predictions] == [
        "de",
        "de",
        "und",
        "und",
        "und",
        "und",
        "fr",
    ]
    assert [(row.confidence, row.host) for row in predictions[2:5]] == [
        (0, "extra")
    ] * 3


def test_rarest_of_many_languages_are_identified_and_retained(spark, small_data):
    rng, rows = random.Random(0), []
    tags = ["".join(letters) for letters in product(ascii_lowercase, repeat=2)][:150]
    for index, tag in enumerate(tags):
        words = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(20)]
        for _ in range(3 if index < 128 else 2):
            rows.append((len(rows), prose(rng, words, 60), tag, "one.example"))
    corpus = table(spark, rows, "doc_id long, text string, lang string, source string")
    predictions = identify_languages(
        documents_to_pages(corpus), fit_languages(corpus)
    ).collect()
    assert sum(row.language == rows[row.doc_id][2] for row in predictions) == len(rows)
    assert drop_unidentified(spark, corpus, small_data).count() == len(rows)


def test_empty_tables(spark, model):
    assert identify_languages(table(spark, [], PAGES_SCHEMA), model).count() == 0
    empty_model = fit_languages(table(spark, [], "text string, lang string"))
    (row,) = identify_languages(
        table(spark, [(1, "text", "en", "x")], PAGES_SCHEMA), empty_model
    ).collect()
    assert row.language == "und"


def test_accuracy_on_held_out_documents_and_sample_pages(spark, medium_data):
    predictions = text_languages(spark, medium_data)
    corpus, pages = (
        read_table(spark, medium_data, name) for name in ("documents", "pages")
    )
    assert predictions.count() == corpus.count() + pages.count()
    eval_rows = corpus.filter(held_out()).join(predictions, "doc_id").collect()
    assert np.mean([row.language == row.lang for row in eval_rows]) >= 0.98
    eval_rows = pages.join(predictions, "page_id").collect()
    assert (
        np.mean(
            [row.language == re.search('lang="(..)', row.html)[1] for row in eval_rows]
        )
        >= 0.98
    )
