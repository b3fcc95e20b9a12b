"""Word tokenization and hashing match a regex reference implementation."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gatebook.llm.arrays import distinct_in_rows, from_binary, to_binary
from gatebook.llm.logistic import fit_logistic, sigmoid, with_bias
from gatebook.llm.words import LOWER_CASE, Words

TEXTS = st.lists(st.none() | st.text("aaaaabAÉé \t\n\0 😀", max_size=60), max_size=6)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], LOWER_CASE)
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    flat_words = [word for text in expected for word in text]
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_long_word_hashes_depend_on_chunk_order():
    chunks = "aaaaaaaa", "bbbbbbbb", "cccccccc"
    text = " ".join(a + b + c for a in chunks for b in chunks for c in chunks)
    assert len(set(Words(pa.array([text]), LOWER_CASE).hashes)) == 27


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 5), max_size=8), max_size=6))
def test_distinct_row_values_round_trip_through_binary_column(rows):
    values = np.array([value for row in rows for value in row], np.uint64)
    column = to_binary(*distinct_in_rows(values, np.cumsum([0, *map(len, rows)])))
    values, offsets = from_binary(column, np.uint64)
    actual = [values[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [sorted(set(row)) for row in rows]


def test_logistic_regression_recovers_weights_and_falls_back_to_prior():
    rng = np.random.default_rng(0)
    features = with_bias(*rng.normal(size=(2, 20_000)))
    labels = (rng.random(20_000) < sigmoid(features @ [-1, 2, 0])).astype(float)
    assert np.allclose(fit_logistic(features, labels, 0.1), [-1, 2, 0], atol=0.1)
    assert fit_logistic(features[:0], labels[:0], 1, [1, 2, 3]).tolist() == [1, 2, 3]
