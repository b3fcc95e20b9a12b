"""Encode full texts as token ids and locate their sentence boundaries."""

from __future__ import annotations

import re
import string
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gatebook.llm.arrays import lengths_to_offsets, concat_ranges, top_bits
from gatebook.llm.words import CASE_SENSITIVE, Words

# A sentence ends at a word that ends in one of these characters or is followed by a line break.
SENTENCE_TERMINATORS = b".!?"
LINE_BREAKS = b"\n\r"
SENTENCE_END_PATTERN = re.compile(r"[.!?](?=\s)|\S(?=[\n\r])", re.ASCII)
WHITESPACE_PROBE_TEXT = "One  two,\tthree's\n\nfour (5) \r\n Été 66. end"
# Trailing punctuation to split off words to save cache entries, if the tokenizer also splits it.
SEPARABLE_PUNCTUATION = ".,;:!?"
CACHE_BITS = 21
CACHED_IDS = 1 << 23
WORD_BATCH_SIZE = 256


class Tokens(NamedTuple):
    """Concatenated token ids, with the token offsets of text boundaries and sentence ends."""

    ids: np.ndarray
    bounds: np.ndarray
    sentence_ends: np.ndarray


def _isin_bytes(values: np.ndarray, target_bytes: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(target_bytes))[values]


def _is_separable(tokenizer: Tokenizer, whole: str, parts: list[str]) -> bool:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in (whole, *parts)
    ]
    return ids[0] == list(chain(*ids[1:]))


class TextEncoder:
    """Encodes one text at a time. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize the texts. Null texts produce no tokens."""
        ids, sentence_ends, text_offsets = [], [], [0]
        for text in texts.fill_null("").to_pylist():
            encoded = self.tokenizer.encode(text, add_special_tokens=False)
            char_ends = [match.end() for match in SENTENCE_END_PATTERN.finditer(text)]
            sentence_ends.extend(
                len(ids)
                + np.searchsorted([start for start, _ in encoded.offsets], char_ends)
            )
            ids.extend(encoded.ids)
            text_offsets.append(len(ids))
        return Tokens(
            np.array(ids, np.uint32),
            np.array(text_offsets),
            np.array(sentence_ends, np.int64),
        )


class WordEncoder:
    """Encodes each distinct word once, for tokenizers that drop the whitespace between words.

    Token ids of recent words are cached in a fixed-size hash table, about 50 MB when full.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self._empty_cache(CACHED_IDS)
        self._mark_ids = np.full(256, -1)
        for punct in SEPARABLE_PUNCTUATION:
            ids = tokenizer.encode(punct, add_special_tokens=False).ids
            if len(ids) == 1 and _is_separable(
                tokenizer, f"word{punct}", ["word", punct]
            ):
                self._mark_ids[ord(punct)] = ids[0]

    def _empty_cache(self, capacity: int) -> None:
        self._slots = np.zeros(
            1 << CACHE_BITS, [("word", "u8"), ("at", "i4"), ("count", "i4")]
        )
        self._ids = np.empty(
            capacity, np.min_scalar_type(self.tokenizer.get_vocab_size())
        )
        self._used = 0

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORD_BATCH_SIZE):
            batch = words[start : start + WORD_BATCH_SIZE]
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            np.add.at(counts[start:], np.array(encoded.word_ids, np.int64), 1)
            ids.extend(encoded.ids)
        return np.array(ids, np.uint32), counts

    def _entries(self, words: Words) -> np.ndarray:
        """Return each word's cache entry, encoding and inserting any cache misses."""
        entries = self._slots.take(top_bits(words.hashes, CACHE_BITS))
        miss_indices = np.flatnonzero(entries["word"] != words.hashes)
        hashes, first_indices, inverse_indices = np.unique(
            words.hashes[miss_indices], True, True
        )
        ids, counts = self._encode_words(words.spelled(miss_indices[first_indices]))
        if self._used + len(ids) > len(self._ids):
            self._empty_cache(max(CACHED_IDS, len(ids)))
            return self._entries(words)
        new_entries = np.empty(len(hashes), entries.dtype)
        new_entries["word"], new_entries["count"] = hashes, counts
        new_entries["at"] = self._used + lengths_to_offsets(counts)[:-1]
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._slots[top_bits(hashes, CACHE_BITS)] = new_entries
        entries[miss_indices] = new_entries[inverse_indices]
        return entries

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize the texts. Null texts produce no tokens."""
        words = Words(texts, CASE_SENSITIVE)
        text_bytes = np.frombuffer(words.written, np.uint8)
        word_ends = words.starts + words.lengths
        punct_ids = self._mark_ids[text_bytes[word_ends - 1]]
        has_punct = (punct_ids >= 0) & _isin_bytes(
            text_bytes[word_ends - 2], string.ascii_letters.encode()
        )
        words.lengths -= has_punct
        entries = self._entries(words)
        counts = entries["count"].astype(np.int64) + has_punct
        token_offsets = lengths_to_offsets(counts)
        ids = self._ids.take(concat_ranges(entries["at"], counts), mode="clip").astype(
            np.uint32
        )
        ids[token_offsets[1:][has_punct] - 1] = punct_ids[has_punct]
        is_sentence_end = _isin_bytes(
            text_bytes[word_ends - 1], SENTENCE_TERMINATORS
        ) | _isin_bytes(text_bytes[word_ends], LINE_BREAKS)
        return Tokens(
            ids, token_offsets[words.bounds], token_offsets[1:][is_sentence_end]
        )


class TokenizerFile:
    """Holds the contents of a ``tokenizers`` file for broadcasting.

    A worker retains the broadcast, and with it the encoder's cache, as long as its tasks use it.
    """

    def __init__(self, path: str) -> None:
        self._content = Path(path).read_text(encoding="utf-8")

    @cached_property
    def encoder(self) -> TextEncoder | WordEncoder:
        """The fastest encoder that produces the same ids as the tokenizer."""
        tokenizer = Tokenizer.from_str(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        is_word_separable = _is_separable(
            tokenizer, WHITESPACE_PROBE_TEXT, WHITESPACE_PROBE_TEXT.split()
        )
        return WordEncoder(tokenizer) if is_word_separable else TextEncoder(tokenizer)
