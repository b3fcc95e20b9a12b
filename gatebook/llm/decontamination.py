"""Detect benchmark contamination in training data by winnowing (Schleimer et al., SIGMOD 2003).

In each sliding window of words, the k-gram with the minimum hash is selected as a fingerprint. Two
texts that share a full window select the same fingerprint, so a join on fingerprints finds every
shared span of that length. Each fingerprint stores its context words, so a match can be expanded to
every window that contains it without rereading either text. Each side is expanded independently and
then joined on the window hash, which avoids a many-to-many join on common opening phrases.

Words are runs of digits, letters and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook.llm.arrays import flatten_matrix, find_run_offsets, to_lists, top_bits
from gatebook.llm.frames import ScratchDir, select_id_and_text, look_up
from gatebook.llm.tasks import map_slices
from gatebook.llm.words import LETTERS_AND_DIGITS, Words

FINGERPRINTS_TYPE = """array<struct<
    fingerprint: long, at: long, size: long, before: array<long>, after: array<long>
>>"""
SPANS_TYPE = "array<struct<start: long, stop: long>>"
# A bitmap filter drops most non-benchmark fingerprints before the join without affecting results.
# It uses about 2 ** EXTRA_FILTER_BITS bits per benchmark fingerprint, capped at 32 MB.
EXTRA_FILTER_BITS = 10
MAX_FILTER_BITS = 28


def winnow(words: Words, gram_hashes: np.ndarray, gram: int, window: int) -> np.ndarray:
    """Return the start position of each window's minimum-hash k-gram, the rightmost on ties."""
    min_hashes = gram_hashes.copy()
    offsets = np.zeros(len(gram_hashes), np.int32)
    for i in range(1, window - gram + 1):
        np.maximum(
            offsets[:-i], (gram_hashes[i:] <= min_hashes[:-i]) * i, out=offsets[:-i]
        )
        np.minimum(min_hashes[:-i], gram_hashes[i:], out=min_hashes[:-i])
    starts = words.gram_starts(window)
    selected = starts + offsets[starts]
    return selected[find_run_offsets(selected)[:-1]]


def _marks(
    words: Words, groups: list[tuple[int, np.ndarray, np.ndarray]], context_size: int
) -> pa.Array:
    """Build each text's fingerprint structs from ``(size, starts, hashes)`` groups.

    Each fingerprint includes ``context_size`` words on either side.
    """
    sizes = np.concatenate([np.full(len(starts), size) for size, starts, _ in groups])
    starts = np.concatenate([starts for _, starts, _ in groups])
    hashes = np.concatenate([hashes for _, _, hashes in groups])
    order = np.argsort(starts, kind="stable")
    sizes, starts, hashes = sizes[order], starts[order], hashes[order]
    text_indices = words.texts_of(starts)
    text_starts = words.bounds[text_indices]
    text_ends = words.bounds[text_indices + 1]

    def gather_context(positions: np.ndarray) -> pa.Array:
        outside = (positions < text_starts[:, None]) | (positions >= text_ends[:, None])
        values, offsets = flatten_matrix(
            words.hashes.view(np.int64)[np.where(outside, 0, positions)]
        )
        return to_lists(pa.array(values, mask=outside.ravel()), offsets)

    fields = {
        "fingerprint": hashes.view(np.int64),
        "at": starts - text_starts,
        "size": sizes,
        "before": gather_context(starts[:, None] - 1 - np.arange(context_size)),
        "after": gather_context((starts + sizes)[:, None] + np.arange(context_size)),
    }
    fingerprints = pa.record_batch(fields).to_struct_array()
    return to_lists(fingerprints, np.searchsorted(starts, words.bounds))


def _fingerprint_items(gram: int, window: int, items: pa.RecordBatch) -> dict:
    words = Words(items["text"], LETTERS_AND_DIGITS)
    gram_hashes = words.grams(gram)
    starts = winnow(words, gram_hashes, gram, window)
    groups = [(gram, starts, gram_hashes[starts])]
    for size in np.intersect1d(words.counts, np.arange(1, window)):
        starts = words.bounds[:-1][words.counts == size]
        groups.append((size, starts, words.grams(size)[starts]))
    return {
        "item_id": items["item_id"],
        "needed": np.minimum(words.counts, window),
        "marks": _marks(words, groups, window - gram),
    }


def _fingerprint_documents(
    gram: int,
    window: int,
    short_sizes: list[int],
    bitmap: Broadcast,
    documents: pa.RecordBatch,
) -> dict:
    words = Words(documents["text"], LETTERS_AND_DIGITS)
    bits = len(bitmap.value).bit_length() + 5

    def prefilter(size: int, starts: np.ndarray, gram_hashes: np.ndarray) -> tuple:
        slots = top_bits(gram_hashes[starts], bits)
        starts = starts[(bitmap.value[slots >> 6] >> (slots & 63)) & 1 == 1]
        return size, starts, gram_hashes[starts]

    gram_hashes = words.grams(gram)
    groups = [prefilter(gram, winnow(words, gram_hashes, gram, window), gram_hashes)]
    groups += [
        prefilter(size, words.gram_starts(size), words.grams(size))
        for size in short_sizes
    ]
    return {
        "doc_id": documents["doc_id"],
        "n_words": words.counts,
        "marks": _marks(words, groups, window - gram),
    }


def _build_bitmap_filter(marks: DataFrame, num_fingerprints: int) -> np.ndarray:
    bits = min(num_fingerprints.bit_length() + EXTRA_FILTER_BITS, MAX_FILTER_BITS)
    slots = marks.select(F.shiftrightunsigned("fingerprint", 64 - bits).alias("slot"))
    cells = slots.groupBy(F.shiftright("slot", 6).alias("cell"))
    cells = cells.agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _expand_to_windows(marks: DataFrame, context_size: int) -> DataFrame:
    """Explode each fingerprint into one row per window of ``needed`` words that contains it.

    Adds the ``window`` hash and ``lead``, the number of words in the window before the fingerprint.
    Windows that extend beyond the text are dropped.
    """
    remaining = (F.col("needed") - F.col("size")).cast("int")

    def hash_window(lead: int) -> Column:
        trail = F.greatest(remaining - lead, F.lit(0))
        context = F.concat(F.slice("before", 1, lead), F.slice("after", 1, trail))
        in_bounds = (remaining >= lead) & (
            F.array_size(F.array_compact(context)) == remaining
        )
        return F.when(in_bounds, F.xxhash64("fingerprint", F.lit(lead), context))

    windows = F.posexplode(F.array(*map(hash_window, range(context_size + 1)))).alias(
        "lead", "window"
    )
    return marks.select("*", windows).filter("window IS NOT NULL")


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent hits into spans and collect the matched item IDs."""
    row_window = Window.partitionBy("row").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(
        F.ifnull(F.col("start") > prev_max_stop, F.lit(True)), F.col("start")
    )
    hits = hits.withColumn("opening", span_start).withColumn(
        "start", F.max("opening").over(row_window)
    )
    spans = hits.groupBy("row", "start").agg(
        F.max("stop").alias("stop"), F.collect_set("item_id").alias("items")
    )
    return spans.groupBy("row").agg(
        F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias(
            "item_ids"
        ),
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Find document spans that share ``window`` consecutive words with a benchmark item.

    Expects ``doc_id, text`` and ``item_id, text``; other columns are ignored. Returns ``doc_id``,
    ``n_words``, ``n_hit``, the matched word ``spans`` (start inclusive, stop exclusive) and the
    distinct ``item_ids`` as sorted strings. Items shorter than the window must match in full.
    ``gram`` is the fingerprint length in words. It trades fingerprint count against false positive
    candidates and does not affect the result.

    Returns one row per document row, including those with null or duplicate IDs. Null and empty
    texts have no words and never match, and long texts are not truncated. Items with a null ID
    still match but are omitted from ``item_ids``. An empty benchmark produces no matches.
    """
    if not 1 <= gram <= window:
        raise ValueError("A fingerprint needs at least one word and at most a window")
    spark = documents.sparkSession
    context_size = window - gram
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    with ScratchDir(documents) as scratch:
        schema = f"item_id string, needed long, marks {FINGERPRINTS_TYPE}"
        item_fingerprints = map_slices(
            items, partial(_fingerprint_items, gram, window), schema
        )
        item_fingerprints = scratch.save(
            item_fingerprints.select("item_id", "needed", F.inline("marks"))
        )
        item_windows = scratch.save(
            _expand_to_windows(item_fingerprints, context_size)
            .select("window", "item_id")
            .distinct()
        )
        item_fingerprints = scratch.save(
            item_fingerprints.select("fingerprint", "needed").distinct()
        )
        count, sizes = item_fingerprints.agg(
            F.count("*"), F.collect_set("needed")
        ).first()
        bitmap = spark.sparkContext.broadcast(
            _build_bitmap_filter(item_fingerprints, count)
        )

        fingerprint_batch = partial(
            _fingerprint_documents, gram, window, sorted(set(sizes) - {window}), bitmap
        )
        schema = f"doc_id long, n_words long, marks {FINGERPRINTS_TYPE}"
        doc_fingerprints = scratch.save_numbered(
            map_slices(select_id_and_text(documents), fingerprint_batch, schema)
        )

        hits = look_up(
            doc_fingerprints.select("row", F.inline("marks")),
            item_fingerprints,
            "fingerprint",
            "row",
        )
        start = F.col("at") - F.col("lead")
        hits = _expand_to_windows(hits, context_size).select(
            "row",
            "window",
            start.alias("start"),
            (start + F.col("needed")).alias("stop"),
        )
        spans = _merge_hit_spans(look_up(hits, item_windows, "window", "row", width=4))
        report = doc_fingerprints.join(spans, "row", "left").select(
            "doc_id",
            "n_words",
            F.ifnull("n_hit", F.lit(0)).alias("n_hit"),
            F.ifnull("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
            F.ifnull("item_ids", F.array()).alias("item_ids"),
        )
        return ScratchDir(documents).save(report)
