"""Sequence packing preserves all tokens in order and chooses minimum-cost splits."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatebook.llm import tokens
from gatebook.llm.packing import (
    PackingConfig,
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from gatebook.llm.queries import get_default_tokenizer_path, packed_pieces, read_table
from tests.llm.support import collect_by_key, make_documents, prose, make_vocabulary

SMALL_RULES = PackingConfig(window=100, range_bytes=3000, stretch_tokens=700)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aB1.,!'s \n\t  \x1c\0́İΣé語😀", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_default_tokenizer_path())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def sort_and_validate_pieces(pieces, window):
    """Sort pieces by sequence and offset, asserting that they are contiguous and fit the window."""
    pieces = sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
    seq_lengths = Counter()
    for piece in pieces:
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= window
    return pieces


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_split_cost_matches_brute_force_minimum(segments):
    positions = list(itertools.accumulate(length for length, _ in segments))
    penalties = dict(zip(positions, (penalty for _, penalty in segments)))

    def compute_cost(splits):
        lengths = np.diff(splits)
        return (
            sum(6 - lengths) + sum(map(penalties.get, splits[1:]))
            if max(lengths) <= 6
            else np.inf
        )

    candidates = (
        subset
        for n in range(len(positions))
        for subset in itertools.combinations(positions[:-1], n)
    )
    splits = find_optimal_splits(positions, list(penalties.values()), 6)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in candidates
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none() | st.lists(EDGE_CASE_FRAGMENTS, max_size=30).map("".join), max_size=5
    )
)
def test_word_encoder_matches_full_text_encoding(tokenizer, texts):
    encoded = tokens.WordEncoder(tokenizer).encode(pa.array(texts, pa.string()))
    actual = [
        encoded.ids[start:stop].tolist()
        for start, stop in zip(encoded.bounds, encoded.bounds[1:])
    ]
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_full_word_cache_does_not_affect_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BITS", 4)
    monkeypatch.setattr(tokens, "CACHED_IDS", 60)
    encoder = tokens.WordEncoder(tokenizer)
    rng = random.Random(1)
    for length in (5, 5, 80, 3, 9, 9, 9, 200):
        text = prose(rng, make_vocabulary()[:40], length)
        assert encoder.encode(pa.array([text])).ids.tolist() == encode_text(
            tokenizer, text
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_preserves_token_order_for_edge_case_rows(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(2)
    rows = [
        (None, "No id."),
        (-5, None),
        (-4, ""),
        (-3, "Same."),
        (-3, "Same."),
        (-3, "Zed."),
    ]
    rows += [(-2, "endless " * 20_000), (-1, " \n ")]
    rows += [(n, prose(rng, make_vocabulary(), rng.randrange(90))) for n in range(120)]
    docs_df = make_documents(
        spark, rng.sample(rows, len(rows)), ["range", "ids", "offset"]
    )
    pieces = sort_and_validate_pieces(
        pack_documents(docs_df, path, SMALL_RULES).collect(), SMALL_RULES.window
    )
    reference_tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, [*encode_text(reference_tokenizer, text), 1]) for doc_id, text in rows
    ]
    assert [
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(unpack_token_ids(piece), piece.start)
    ] == [
        (doc_id, len(ids), pos, token)
        for doc_id, ids in expected
        for pos, token in enumerate(ids)
    ]
    repartitioned_pieces = pack_documents(
        docs_df.repartition(7), path, SMALL_RULES
    ).collect()
    assert sort_and_validate_pieces(repartitioned_pieces, SMALL_RULES.window) == pieces


def test_splits_at_sentence_boundaries_and_pads_sequences(spark, tokenizer):
    rows = [(1, "one two three. " * 5), (2, "one two three"), (3, "one " * 7)]
    pieces_df = pack_documents(
        make_documents(spark, rows),
        get_default_tokenizer_path(),
        PackingConfig(window=10),
    )
    assert {unpack_token_ids(piece)[-1] for piece in pieces_df.collect()} == {
        1,
        *encode_text(tokenizer, "."),
    }
    sequences = sorted(build_padded_sequences(pieces_df, window=10).collect())
    assert [len(unpack_token_ids(row)) for row in sequences] == [8, 8, 10, 8]
    unpadded = [token for row in sequences for token in unpack_token_ids(row) if token]
    assert unpadded == [
        token for _, text in rows for token in [*encode_text(tokenizer, text), 1]
    ]


def test_empty_table(spark):
    assert (
        pack_documents(make_documents(spark, []), get_default_tokenizer_path()).count()
        == 0
    )


def test_sample_data_manifest_has_low_padding_overhead(spark, medium_data, tokenizer):
    corpus = collect_by_key(read_table(spark, medium_data, "documents"), "doc_id")
    tokens_by_doc = {
        doc_id: [*encode_text(tokenizer, row.text), 1] for doc_id, row in corpus.items()
    }
    pieces = sort_and_validate_pieces(packed_pieces(spark, medium_data).collect(), 2048)
    for piece in pieces:
        ids = tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    num_packed_tokens = sum(piece.length for piece in pieces)
    assert num_packed_tokens == sum(map(len, tokens_by_doc.values()))
    assert num_packed_tokens >= 0.97 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
