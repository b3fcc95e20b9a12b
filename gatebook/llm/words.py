"""Vectorised tokenisation and hashing of text batches, without a Python object per word.

Words and n-grams are identified by 64-bit hashes, so a collision occurs about once in 10 ** 19
comparisons.
"""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatebook.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
    row_sums,
)

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: set[str]) -> bytes:
    return bytes(SPACE if chr(code) in separators else code for code in range(256))


# The translation tables map each UTF-8 byte to its normalised form, and separators to a space.
ASCII = set(map(chr, range(128)))
CASE_SENSITIVE = _build_translation_table(set(string.whitespace))
LOWER_CASE = CASE_SENSITIVE.lower()
LETTERS_AND_DIGITS = _build_translation_table(
    ASCII - set(string.ascii_letters + string.digits)
).lower()
LETTERS = _build_translation_table(ASCII - set(string.ascii_letters)).lower()


def join_with_spaces(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return one buffer of space-prefixed texts, right-padded with eight spaces, and their offsets."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    values, offsets = from_binary(pc.binary_join_element_wise(b"", texts, b" "))
    return b"".join([values.data, b" " * 8]), offsets


class Words:
    """A tokenised batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    A null text has no words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        self.written, text_offsets = join_with_spaces(texts)
        data = self.written.translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)
        self._eights = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def _bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._bytes_at(self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each full word, computed in eight-byte chunks."""
        hashes = mix64(self._heads + self.lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_words = np.flatnonzero(self.lengths > 8)
        num_tail_chunks = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, num_tail_chunks)
        offsets = concat_ranges(1, num_tail_chunks) * 8
        chunks = self._bytes_at(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        chunks = mix64(mix64(chunks) + offsets.view(np.uint64))
        hashes[long_words] = mix64(
            hashes[long_words] + row_sums(chunks, lengths_to_offsets(num_tail_chunks))
        )
        return hashes

    def beginnings(self, size: int) -> np.ndarray:
        """Hash each word's prefix of ``size`` bytes. ``size`` must be at most seven."""
        return mix64((self._heads & LOW_BYTE_MASKS[size]) | np.uint64(size << 56))

    def endings(self, size: int) -> np.ndarray:
        """Hash each word's suffix of ``size`` bytes. ``size`` must be at most eight."""
        suffix_lengths = np.minimum(self.lengths, size)
        return mix64(
            self._bytes_at(self.starts + self.lengths - suffix_lengths, suffix_lengths)
        )

    def spelled(self, word_indices: np.ndarray) -> list[str]:
        """Return the original, unnormalised text of the given words."""
        spans = zip(
            self.starts[word_indices].tolist(), self.lengths[word_indices].tolist()
        )
        return [
            self.written[start : start + length].decode(errors="replace")
            for start, length in spans
        ]

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word. See ``gram_starts``."""
        ngrams = self.hashes.copy()
        for offset in range(1, size):
            ngrams *= GOLDEN_RATIO_64
            ngrams[:-offset] += self.hashes[offset:]
        return mix64(ngrams)

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start indices of the ``size``-word n-grams that do not cross a text boundary."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1
