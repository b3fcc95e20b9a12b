"""Pack documents into fixed-length token sequences, ordered by document id.

A sequence can end at a document boundary at no cost, or at a sentence boundary with a penalty.
Dynamic programming finds the splits that minimise padding plus penalties. The best predecessor of
a position is the cheapest split within one window, which a monotonic queue gives in constant time.

The corpus is partitioned into id ranges that tasks pack independently, in chunks of a few million
tokens (``stretch_tokens``). Splits are optimal within a chunk, and each chunk adds at most one
partially filled sequence. Ranges and chunks depend only on the data, not on its partitioning.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.llm.arrays import lengths_to_offsets, find_run_offsets, to_binary
from gatebook.llm.frames import select_id_and_text, hash_uniform
from gatebook.llm.tasks import Batches, map_partitions, slice_batches
from gatebook.llm.tokens import TokenizerFile, Tokens

PIECES_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary
"""
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 8
SEQUENCES_PER_RANGE = 1 << 40


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequence length, EOS token id and split penalties (in padding tokens).

    A sentence is split internally, at ``word_penalty``, only if it is longer than the window.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    word_penalty: int = 64
    range_bytes: int = 2 << 20
    stretch_tokens: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.window, self.range_bytes, self.stretch_tokens) < 1:
            raise ValueError("Windows, ranges and stretches cannot be empty")
        if min(self.sentence_penalty, self.word_penalty) < 0:
            raise ValueError("Penalties cannot be negative")


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return optimal splits from 0 to the last of the sorted ``positions``, at most a window apart.

    Total padding is one window per sequence minus the token count, which is constant. It is
    therefore enough to minimise the sum of ``window + penalty`` over all splits.
    """
    # Entries are (cost, position, previous split's entry), ordered by increasing cost.
    queue = deque([(0, 0, None)])
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - window:
            queue.popleft()
        best = queue[0]
        cost = best[0] + window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, best))
    splits, entry = [], queue[-1]
    while entry:
        splits.append(entry[1])
        entry = entry[2]
    return splits[::-1]


def _find_candidate_splits(
    tokens: Tokens, rules: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence can end and the penalty for each."""
    split_types = np.zeros(len(tokens.ids) + 1, np.int8)
    penalties = np.array([0, rules.word_penalty, rules.sentence_penalty, 0])
    split_types[tokens.sentence_ends] = 2
    split_types[tokens.bounds] = 3
    positions = np.flatnonzero(split_types)
    for oversized_idx in np.flatnonzero(np.diff(positions) > rules.window):
        start, stop = positions[oversized_idx : oversized_idx + 2]
        split_types[start + 1 : stop : max(rules.window // 128, 1)] = 1
    positions = np.flatnonzero(split_types)[1:]
    return positions.tolist(), penalties[split_types[positions]].tolist()


def _slice_with_eos(
    tokens: Tokens, start_doc: int, stop_doc: int, eos_id: int
) -> Tokens:
    """Return the documents in ``[start_doc, stop_doc)``, each followed by the EOS token."""
    start = tokens.bounds[start_doc]
    stop = tokens.bounds[stop_doc]
    offsets = tokens.bounds[start_doc : stop_doc + 1] - start
    sentence_ends = tokens.sentence_ends
    sentence_ends = (
        sentence_ends[(sentence_ends > start) & (sentence_ends < stop)] - start
    )
    return Tokens(
        np.insert(tokens.ids[start:stop], offsets[1:], eos_id),
        offsets + np.arange(len(offsets)),
        sentence_ends + np.searchsorted(offsets[1:], sentence_ends, "right"),
    )


def _iter_document_runs(
    batches: Batches, tokenizer: TokenizerFile, rules: PackingConfig
) -> Iterator[tuple]:
    """Yield runs of tokenized documents in order as ((range id, chunk id), doc ids, tokens)."""
    current_range, tokens_seen = None, 0
    for batch in slice_batches(batches, "text"):
        range_offsets = find_run_offsets(batch["range"].to_numpy())
        for rows in (
            batch[start:stop] for start, stop in zip(range_offsets, range_offsets[1:])
        ):
            if rows["range"][0].as_py() != current_range:
                current_range = rows["range"][0].as_py()
                tokens_seen = 0
            tokens = tokenizer.encoder.encode(rows["text"])
            doc_offsets = tokens_seen + tokens.bounds + np.arange(len(tokens.bounds))
            chunk_ids = doc_offsets[:-1] // rules.stretch_tokens
            tokens_seen = doc_offsets[-1]
            run_offsets = find_run_offsets(chunk_ids)
            for start_doc, stop_doc in zip(run_offsets, run_offsets[1:]):
                run_tokens = _slice_with_eos(tokens, start_doc, stop_doc, rules.end_id)
                yield (current_range, chunk_ids[start_doc]), rows["doc_id"][
                    start_doc:stop_doc
                ].to_pylist(), run_tokens


def _concat_tokens(parts: tuple[Tokens, ...]) -> Tokens:
    offsets = lengths_to_offsets([len(part.ids) for part in parts])
    return Tokens(
        np.concatenate([part.ids for part in parts], dtype="<u4"),
        lengths_to_offsets(np.concatenate([np.diff(part.bounds) for part in parts])),
        np.concatenate(
            [part.sentence_ends + offset for part, offset in zip(parts, offsets)]
        ),
    )


def _pack_ranges(
    tokenizer: Broadcast, rules: PackingConfig, batches: Batches
) -> Batches:
    next_sequence_id = 0
    chunks = groupby(
        _iter_document_runs(batches, tokenizer.value, rules), lambda run: run[0]
    )
    for (range_id, _), runs in chunks:
        _, doc_ids, tokens = zip(*runs)
        doc_ids = pa.array([doc_id for run in doc_ids for doc_id in run], pa.int64())
        tokens = _concat_tokens(tokens)
        splits = np.array(
            find_optimal_splits(*_find_candidate_splits(tokens, rules), rules.window)
        )
        piece_offsets = np.union1d(splits, tokens.bounds)
        doc_indices = np.searchsorted(tokens.bounds, piece_offsets[:-1], "right") - 1
        sequence_indices = np.searchsorted(splits, piece_offsets[:-1], "right") - 1
        next_sequence_id = max(next_sequence_id, range_id * SEQUENCES_PER_RANGE)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": piece_offsets[:-1] - tokens.bounds[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(tokens.bounds)[doc_indices],
                "sequence_id": next_sequence_id + sequence_indices,
                "offset": piece_offsets[:-1] - splits[sequence_indices],
                "ids": to_binary(tokens.ids, piece_offsets),
            }
        )
        next_sequence_id += len(splits) - 1


def _assign_range_id(documents_df: DataFrame, range_bytes: int) -> Column:
    """Assign each document to one of at most ``MAX_RANGES`` id ranges of similar byte size."""
    doc_bytes = F.ifnull(F.octet_length("text"), F.lit(0)).cast("long") + 1
    total_bytes = documents_df.agg(F.sum(doc_bytes)).first()[0] or 0
    bytes_per_sample = max(range_bytes, total_bytes / MAX_RANGES) / SAMPLES_PER_RANGE
    sampled_ids = (
        documents_df.filter(hash_uniform("doc_id") * bytes_per_sample < doc_bytes)
        .select("doc_id")
        .dropna()
    )
    sampled_ids = sampled_ids.distinct().toArrow()["doc_id"].to_numpy()
    boundaries = np.sort(sampled_ids)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE][
        : MAX_RANGES - 1
    ].tolist()
    boundaries_col = F.from_json(F.lit(str(boundaries)), "array<long>")
    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance_binary_search(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at(boundaries_col, index + step) <= F.col("doc_id")
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance_binary_search)


def pack_documents(
    documents_df: DataFrame, tokenizer_file: str, rules: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into sequences.

    Expects ``doc_id, text``; other columns are ignored. Returns one row per piece: ``doc_id``, its
    ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its ``sequence_id`` and
    ``offset`` in that sequence, and its token ``ids`` as little-endian 32-bit integers. Sequence
    ids increase with ``doc_id`` but are not consecutive. Every token belongs to exactly one piece,
    regardless of document length.

    Null or empty text yields only the EOS token. Null ids sort first, and rows with duplicate ids
    are all packed, ordered by text. Empty input produces no pieces.
    """
    documents_df = select_id_and_text(documents_df)
    tokenizer = documents_df.sparkSession.sparkContext.broadcast(
        TokenizerFile(tokenizer_file)
    )
    with_range_df = documents_df.withColumn(
        "range", _assign_range_id(documents_df, rules.range_bytes)
    )
    sorted_df = with_range_df.repartition("range").sortWithinPartitions(
        "range", "doc_id", "text"
    )
    return map_partitions(
        sorted_df, partial(_pack_ranges, tokenizer, rules), PIECES_SCHEMA
    )


def build_padded_sequences(
    pieces_df: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id, n_tokens, ids`` for each sequence, with ``ids`` padded to ``window``.

    Sequences whose length is a power of two are not padded.
    """
    ordered_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            ordered_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        ).alias("ids"),
    )
    padded = F.rpad("ids", 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return sequences_df.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )
