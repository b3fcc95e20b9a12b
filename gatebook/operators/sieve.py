"""Bloom filter that avoids shuffling a whole table when joining it to a small set of keys.

The filter uses ten bits per key for a false positive rate of about 2%, which rises once its size
is capped at ``MAX_BLOCKS``. There are no false negatives, so it is safe before an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 400
WORDS_PER_BLOCK = 64
# Caps the broadcast bitmap at 64 MB.
MAX_BLOCKS = 2**17


def _bloom_position(
    key_cols: Sequence[Column | str], num_blocks: int
) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index within the block and mask of up to four bits."""
    key_hash = F.xxhash64(*key_cols)
    one = F.lit(1).cast("long")

    def extract_index(shift: int, modulus: int) -> Column:
        return (F.shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    bits = (
        F.call_function("shiftleft", one, extract_index(shift, 64))
        for shift in (0, 6, 12, 18)
    )
    return (
        extract_index(32, num_blocks),
        extract_index(24, WORDS_PER_BLOCK),
        reduce(Column.bitwiseOR, bits),
    )


def sieve(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys_df`` and non-matches, without shuffling it.

    Null keys compare equal. ``keys_df`` is read more than once, so it should be materialized.
    """
    num_blocks = min(keys_df.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    block, word, mask = _bloom_position(
        [F.col(c).cast(df.schema[c].dataType) for c in key_cols], num_blocks
    )
    words = keys_df.groupBy(block.alias("_block"), word.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    word_map = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "found"
    )
    dense_words = F.transform(
        F.sequence(F.lit(0), F.lit(WORDS_PER_BLOCK - 1)),
        lambda i: F.try_element_at("found", i),
    )
    bitmap = (
        words.groupBy("_block")
        .agg(word_map)
        .select("_block", dense_words.alias("_words"))
    )

    block, word, mask = _bloom_position(key_cols, num_blocks)
    probed = df.join(F.broadcast(bitmap), block == F.col("_block"), "left")
    might_match = F.get("_words", word).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)
