"""Partition a corpus into candidate clusters so that similar documents always share a cluster.

Unrelated texts are all at Jaccard distance 1 from each other and from any pivot, so pivots alone
cannot separate them. Prefix filtering can. With shingles ordered from rare to frequent, two sets
with similarity of at least ``t`` have a first common shingle, and at least a fraction ``t`` of each
set lies at or after it. Each document therefore gets an edge to the *leader* (minimum document ID)
of every shared shingle in its prefix, and the clusters are the connected components of this graph.
Most documents have too many unique shingles to get any edge.

The smaller of two similar sets must overlap by a fraction of at least ``2t / (1 + t)``. Sets that
overlap less than that with the whole corpus cannot match each other, so their ``home`` flag is
false. This prunes pairs of pages that share a long template and little else.

Shingles are counted across all documents in buckets of bounded size. Only 32 bits of each shingle
hash are shuffled with its bucket ID: a collision can add an edge but never drop one.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook.llm.arrays import (
    SortedHashIndex,
    from_binary,
    mix64,
    concat_ranges,
    find_run_offsets,
    to_binary,
)
from gatebook.llm.frames import look_up, hash_uniform
from gatebook.llm.shingles import ShingleSets
from gatebook.llm.tasks import map_groups, map_slices
from gatebook.operators.components import connected_components
from gatebook.sources.scratch import Scratch

SHINGLES_PER_BUCKET = 1 << 20
MIN_BUCKETS = 256
POSTING_SLICE_BYTES = 4 << 20
# Very frequent shingles would skew their buckets, so they are detected and ranked from a sample
# and partitioned by document instead. The ranking does not affect the final matches.
SAMPLED_SHARE = 0.01
MIN_SAMPLE_FREQUENCY = 6
MAX_FREQUENT_SHINGLES = 1 << 19
FREQUENT_RANK_OFFSET = 1 << 48


class FrequentShingles(NamedTuple):
    """High-frequency shingles with their ranks and leader document IDs."""

    shingles: SortedHashIndex
    ranks: np.ndarray
    leaders: np.ndarray


def _build_postings(size: int, documents: pa.RecordBatch) -> dict:
    shingle_sets = ShingleSets.of_texts(documents["text"], size)
    doc_ids = np.repeat(documents["doc_id"].to_numpy(), shingle_sets.sizes)
    return {"shingle": shingle_sets.values.view(np.int64), "doc_id": doc_ids}


def _find_frequent_shingles(documents: DataFrame, size: int) -> FrequentShingles:
    sample = documents.filter(hash_uniform("doc_id") < SAMPLED_SHARE)
    counts = map_slices(
        sample, partial(_build_postings, size), "shingle long, doc_id long"
    )
    counts = counts.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id")
    )
    counts = counts.filter(F.col("holders") >= MIN_SAMPLE_FREQUENCY)
    ranked = counts.orderBy(F.desc("holders"), "shingle")
    shingles, doc_freqs, leaders = (
        column.to_numpy() for column in ranked.limit(MAX_FREQUENT_SHINGLES).toArrow()
    )
    order = np.argsort(shingles.view(np.uint64))
    shingle_index = SortedHashIndex(shingles.view(np.uint64)[order])
    return FrequentShingles(
        shingle_index, FREQUENT_RANK_OFFSET + doc_freqs[order], leaders[order]
    )


def _postings(
    size: int, buckets: int, frequent: Broadcast, documents: pa.RecordBatch
) -> dict:
    """Return one row per bucket with its shingle keys and delta-encoded document IDs.

    Frequent shingles go to negative bucket IDs and are keyed by their index in ``frequent``.
    """
    postings = _build_postings(size, documents)
    shingles = postings["shingle"].view(np.uint64)
    doc_ids = postings["doc_id"]
    keys = shingles.astype(np.uint32)
    bucket_ids = (shingles >> np.uint64(32)).view(np.int64) * buckets >> 32
    matched, frequent_indices = frequent.value.shingles.find(shingles)
    keys[matched] = frequent_indices
    bucket_ids[matched] = ~(
        mix64(doc_ids[matched].view(np.uint64)).view(np.int64) % buckets
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(-buckets)), kind="stable")
    bucket_ids = bucket_ids[order]
    doc_ids = doc_ids[order]
    run_offsets = find_run_offsets(bucket_ids)
    deltas = np.diff(doc_ids, prepend=0)
    deltas[run_offsets[:-1]] = doc_ids[run_offsets[:-1]]
    return {
        "bucket": bucket_ids[run_offsets[:-1]],
        "keys": to_binary(keys[order], run_offsets),
        "steps": to_binary(deltas, run_offsets),
    }


def _count_shared_shingles(frequent: Broadcast, postings: pa.RecordBatch) -> dict:
    """Count the shared shingles in one bucket by document, rank and leader."""
    keys, offsets = from_binary(postings["keys"], np.uint32)
    deltas, _ = from_binary(postings["steps"], np.int64)
    doc_ids = np.cumsum(deltas)
    doc_ids -= np.repeat((doc_ids - deltas)[offsets[:-1]], np.diff(offsets))
    if postings["bucket"][0].as_py() < 0:
        ranks = frequent.value.ranks[keys]
        leaders = frequent.value.leaders[keys]
    else:
        order = np.argsort(keys)
        doc_ids = doc_ids[order]
        run_offsets = find_run_offsets(keys[order])
        is_shared = np.diff(run_offsets) > 1
        counts = np.diff(run_offsets)[is_shared]
        leaders = np.repeat(
            np.minimum.reduceat(doc_ids, run_offsets[:-1])[is_shared], counts
        )
        ranks = np.repeat(counts, counts)
        doc_ids = doc_ids[concat_ranges(run_offsets[:-1][is_shared], counts)]
    shared = pa.table({"doc_id": doc_ids, "rank": ranks, "leader": leaders})
    grouped = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return {
        **{name: grouped[name] for name in shared.column_names},
        "held": grouped["count_all"],
    }


def _meets_min_overlap(share: Fraction) -> Column:
    return F.col("onward") * share.denominator >= F.col("n_shingles") * share.numerator


def find_candidate_clusters(
    documents: DataFrame,
    distinct_sets: DataFrame,
    size: int,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return the sets that share a cluster, with the cluster ID as ``region`` and a ``home`` flag.

    Each row of ``distinct_sets`` is a distinct set of ``n_shingles`` shingles that occurs in
    ``copies`` documents, the minimum ID of which is ``doc_id``. ``home`` is true if the set has
    enough overlap to be the smaller side of a similar pair.
    """
    spark = documents.sparkSession
    total_shingles = (
        distinct_sets.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0
    )
    num_buckets = max(total_shingles // SHINGLES_PER_BUCKET, MIN_BUCKETS)
    frequent = spark.sparkContext.broadcast(_find_frequent_shingles(documents, size))
    postings = map_slices(
        documents,
        partial(_postings, size, num_buckets, frequent),
        "bucket long, keys binary, steps binary",
        size=POSTING_SLICE_BYTES,
    )
    schema = "doc_id long, rank long, leader long, held long"
    shared = map_groups(
        postings, ["bucket"], partial(_count_shared_shingles, frequent), schema
    )
    shared = shared.groupBy("doc_id", "rank", "leader").agg(F.sum("held").alias("held"))

    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("rank"), F.desc("leader")
    )
    shared = shared.withColumn("onward", F.sum("held").over(suffix_window))
    edges = shared.join(distinct_sets, "doc_id").filter(_meets_min_overlap(threshold))
    meets_strict_overlap = _meets_min_overlap(2 * threshold / (1 + threshold)).alias(
        "home"
    )
    edges = scratch.save(
        edges.select("leader", meets_strict_overlap, *distinct_sets.columns)
    )

    clusters = connected_components(edges.select("doc_id", "leader"), scratch).toDF(
        "doc_id", "region"
    )
    members = edges.join(clusters, "doc_id").groupBy("region", *distinct_sets.columns)
    members = scratch.save(members.agg(F.bool_or("home").alias("home")))
    candidate_clusters = members.groupBy("region").agg(
        (F.bool_or("home") & (F.count("*") > 1)).alias("links")
    )
    candidate_clusters = scratch.save(candidate_clusters.filter("links").drop("links"))
    return scratch.save(look_up(members, candidate_clusters, "region", "doc_id"))
