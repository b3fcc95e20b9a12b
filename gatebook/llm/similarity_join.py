"""An exact self-join on the Jaccard distance of word shingles, by recursive Voronoi partitioning.

Implements the method of Jacox and Samet (TODS 2008) as Spark jobs:

1. Identical sets are deduplicated and grouped into candidate clusters (see ``islands``), which
   form the initial regions.
2. A region too large for one task is partitioned around pivots, slice by slice. Sets in the window
   along a boundary are replicated to the other side. Each level is written to shared storage.
3. A region that fits in one task is partitioned further there, and its leaves are compared exactly.
4. A large region that partitioning no longer shrinks is compared in tiles of bounded size. Its
   core sets, those within half a radius of its pivot, are linked without being compared.

Tasks emit only a spanning forest and link counts, never the full edge list.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.llm import voronoi
from gatebook.llm.frames import ScratchDir, select_id_and_text, look_up
from gatebook.llm.islands import find_candidate_clusters
from gatebook.llm.shingles import ShingleSets
from gatebook.llm.tasks import map_groups, map_slices
from gatebook.operators.components import connected_components
from gatebook.operators.skew import get_shuffle_partitions
from gatebook.sources.scratch import Scratch

SET_COLUMNS = ("region", "doc_id", "fingerprint", "copies", "shingles", "home")
SETS_SCHEMA = "region long, doc_id long, fingerprint binary, copies long, shingles binary, home boolean"
EDGE_COLUMNS = ("doc_id", "root")
# A region with more than SETS_PER_TASK sets is split across tasks, however small the sets are. Once
# every task has a tile, tiles grow up to SETS_PER_TILE to reduce replication.
SETS_PER_TASK = 1024
SETS_PER_TILE = 16 * 1024


def _to_bool_array(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _summarise_shingles(size: int, documents: pa.RecordBatch) -> dict:
    sets = ShingleSets.of_texts(documents["text"], size)
    return {
        "doc_id": documents["doc_id"],
        "n_shingles": sets.sizes,
        "fingerprint": sets.fingerprints(),
    }


def _with_shingles(size: int, members: pa.RecordBatch) -> dict:
    """Add shingle sets. When texts share an id, keep only those with the expected fingerprint."""
    sets = ShingleSets.of_texts(members["text"], size)
    matches_fingerprint = pc.equal(sets.fingerprints(), members["fingerprint"])
    members = members.append_column("shingles", sets.to_column()).filter(
        matches_fingerprint
    )
    return {name: members[name] for name in SET_COLUMNS}


def _partition_slice(radius: float, rows: pa.RecordBatch) -> dict:
    """Partition a slice of a region. Rows with a non-null ``lane`` are the candidate pivots."""
    rows = rows.sort_by("lane")
    num_candidates = len(rows) - rows["lane"].null_count
    pivots = voronoi.choose_pivots(
        ShingleSets.of_column(rows["shingles"][:num_candidates]), radius
    )
    rows = rows[num_candidates:]
    distances = pivots.distances(ShingleSets.of_column(rows["shingles"]))
    partitions = list(voronoi.split(distances, _to_bool_array(rows["home"]), radius))
    partitioned_rows = rows.take(np.concatenate([part.rows for part in partitions]))
    return {
        **{name: partitioned_rows[name] for name in SET_COLUMNS},
        "home": np.concatenate([part.home for part in partitions]),
        "pivot": np.concatenate(
            [np.full(len(part.rows), part.pivot) for part in partitions]
        ),
        "core": np.concatenate([part.core for part in partitions]),
        "pairs_before": partitioned_rows["pairs"],
    }


def _join_tile(threshold: Fraction, rows: pa.RecordBatch) -> dict:
    """Return each linked set with its linked document count and its smallest reachable id."""
    rows = rows.sort_by("doc_id")
    is_home = _to_bool_array(rows["home"])
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for edges in voronoi.find_region_edges(
        ShingleSets.of_column(rows["shingles"]), is_home, threshold
    ):
        if rows["low"][0] != rows["high"][0]:
            edges = edges[:, ~is_home[edges[1]]]
        np.add.at(link_counts, edges.ravel(), copies[edges[::-1].ravel()])
        voronoi.merge_components(roots, edges)
    linked_indices = np.flatnonzero(link_counts)
    return {
        "doc_id": rows["doc_id"].take(linked_indices),
        "fingerprint": rows["fingerprint"].take(linked_indices),
        "root": rows["doc_id"].take(roots[linked_indices]),
        "links": link_counts[linked_indices],
    }


def _hash_bucket(num_buckets: Column) -> Column:
    """Hash each set into one of ``num_buckets`` buckets, salted by region."""
    return F.pmod(F.xxhash64("fingerprint", "region"), num_buckets)


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _compute_region_sizes(rows: DataFrame, capacity: int) -> DataFrame:
    """Compute each region's load, in tasks, and its block count for each category of set.

    The categories are core, loose (home but not core) and guest (replicated from another region).
    """
    capacity_share = F.least(F.length("shingles") / (8 * capacity), F.lit(0.5))
    is_home, is_core = F.col("home"), F.col("core")

    def estimate_load(condition: Column, max_sets: int) -> Column:
        return F.sum(
            F.greatest(capacity_share, F.lit(1 / max_sets)) * condition.cast("int")
        )

    def count_blocks(condition: Column) -> Column:
        max_blocks, min_blocks = (
            F.ceil(2 * estimate_load(condition, max_sets))
            for max_sets in (SETS_PER_TASK, SETS_PER_TILE)
        )
        return F.greatest(
            min_blocks,
            F.least(max_blocks, F.lit(math.isqrt(get_shuffle_partitions(rows)))),
        )

    regions_df = rows.groupBy("region").agg(
        count_blocks(is_home & ~is_core).alias("loose_blocks"),
        count_blocks(is_core).alias("core_blocks"),
        count_blocks(~is_home).alias("guest_blocks"),
        estimate_load(F.lit(True), SETS_PER_TASK).alias("load"),
        (F.count_if(is_home).cast("double") * F.count("*")).alias("pairs"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(is_core, F.col("doc_id"))).alias("core_root"),
    )
    return regions_df.filter("pairs > 1")


def _split_regions(rows: DataFrame, threshold: Fraction) -> DataFrame:
    pivot_bucket = _hash_bucket(F.lit(voronoi.NUM_PIVOTS)).alias("lane")
    candidates_df = rows.filter("home").groupBy("region", "load", pivot_bucket)
    candidates_df = candidates_df.agg(
        F.min_by("shingles", "fingerprint").alias("shingles")
    )
    sliced_df = rows.withColumn("slice", _hash_bucket(F.ceil("load"))).unionByName(
        candidates_df.withColumn("slice", F.explode(_index_sequence(F.ceil("load")))),
        allowMissingColumns=True,
    )
    schema = f"{SETS_SCHEMA}, pivot long, core boolean, pairs_before double"
    partition_fn = partial(_partition_slice, float(1 - threshold))
    partitioned_df = map_groups(sliced_df, ["region", "slice"], partition_fn, schema)
    return partitioned_df.withColumn("region", F.xxhash64("region", "pivot")).drop(
        "pivot"
    )


def _join_regions(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join each region in one task or, if too large, in tiles of two half-sized blocks."""
    is_tiled = F.col("load") > 1
    is_home = F.col("home")
    is_core = F.col("core")
    loose_blocks, core_blocks, guest_blocks = map(
        F.col, ("loose_blocks", "core_blocks", "guest_blocks")
    )
    first_block = (
        F.when(is_core, loose_blocks)
        .when(is_home, 0)
        .otherwise(loose_blocks + core_blocks)
    )
    category_blocks = (
        F.when(is_core, core_blocks).when(is_home, loose_blocks).otherwise(guest_blocks)
    )
    partner_blocks = F.filter(
        _index_sequence(loose_blocks + core_blocks + guest_blocks),
        lambda block: is_home & ~is_core
        | (block < first_block)
        | (block >= first_block + category_blocks),
    )
    block = F.when(is_tiled, first_block + _hash_bucket(category_blocks)).otherwise(0)
    partner_block = F.explode(
        F.when(is_tiled, partner_blocks).otherwise(F.array(F.lit(0)))
    )
    tiles_df = rows.withColumn("block", block).withColumn("partner", partner_block)
    tiles_df = tiles_df.withColumn(
        "home", is_home & (F.col("block") <= F.col("partner"))
    ).select(
        *SET_COLUMNS,
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    schema = "doc_id long, fingerprint binary, root long, links long"
    matches_df = map_groups(
        tiles_df, ["region", "low", "high"], partial(_join_tile, threshold), schema
    )
    core_link_count = F.col("core_copies") - F.col("copies")
    cliques_df = rows.filter(is_tiled & is_core).select(
        "doc_id", "fingerprint", "core_root", core_link_count
    )
    return matches_df.union(cliques_df)


def _find_linked_sets(
    sets_df: DataFrame, threshold: Fraction, capacity: int, scratch: Scratch
) -> DataFrame:
    """Partition and join regions level by level.

    An oversized region is split again only if the previous split at least halved its pair count.
    """
    initial_columns = {"core": F.lit(False), "pairs_before": F.lit(float("inf"))}
    level_df = scratch.save(sets_df.withColumns(initial_columns))
    results = []
    while True:
        regions_df = scratch.save(_compute_region_sizes(level_df, capacity))
        level_df = look_up(level_df, regions_df, "region", "fingerprint")
        should_split = (F.col("load") > 1) & (
            2 * F.col("pairs") <= F.col("pairs_before")
        )
        results.append(
            scratch.save(_join_regions(level_df.filter(~should_split), threshold))
        )
        if level_df.filter(should_split).isEmpty():
            return reduce(DataFrame.union, results)
        level_df = scratch.save(
            _split_regions(level_df.filter(should_split), threshold)
        )


def _build_duplicate_id_edges(
    summary_df: DataFrame, unique_sets_df: DataFrame
) -> DataFrame:
    """Build edges from each duplicated ``doc_id`` to the representative ids of its rows' sets."""
    duplicate_ids_df = summary_df.groupBy("doc_id").count().filter("count > 1")
    duplicates_df = summary_df.join(duplicate_ids_df, "doc_id", "semi")
    return duplicates_df.join(
        unique_sets_df.withColumnRenamed("doc_id", "root"), "fingerprint"
    ).select(*EDGE_COLUMNS)


def find_jaccard_components(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    capacity: int = 1 << 20,
) -> DataFrame:
    """Find connected components of documents linked by shingle Jaccard similarity >= ``threshold``.

    Reads ``doc_id, text``; other columns are ignored. For each row, returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its component) and ``n_links`` (the number
    of other rows linked to it). ``capacity`` is the approximate number of shingles per task and
    does not affect the result.

    Texts are not truncated. A text that is null or has no words has no links. Rows with duplicate
    ids are all returned, and those with words share a component. Rows with a null id cannot be
    referenced and are dropped. Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_size < 1 or capacity < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and the sizes must be positive"
        )
    spark = documents.sparkSession
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    documents = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    with ScratchDir(documents) as scratch:
        schema = "doc_id long, n_shingles long, fingerprint binary"
        summary_df = scratch.save(
            map_slices(documents, partial(_summarise_shingles, shingle_size), schema)
        )
        unique_sets_df = summary_df.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles"
        )
        min_doc_id = F.min("doc_id").alias("doc_id")
        unique_sets_df = scratch.save(
            unique_sets_df.agg(min_doc_id, F.count("*").alias("copies"))
        )

        members_df = find_candidate_clusters(
            documents, unique_sets_df, shingle_size, exact_threshold, scratch
        )
        members_df = look_up(documents, members_df, "doc_id", "doc_id")
        sets_df = map_slices(
            members_df, partial(_with_shingles, shingle_size), SETS_SCHEMA
        )
        linked_df = _find_linked_sets(
            sets_df.dropDuplicates(["fingerprint"]), exact_threshold, capacity, scratch
        )

        edges_df = linked_df.select(*EDGE_COLUMNS).union(
            _build_duplicate_id_edges(summary_df, unique_sets_df)
        )
        components_df = connected_components(edges_df, scratch)
        link_counts_df = linked_df.groupBy("fingerprint").agg(
            F.sum("links").alias("links")
        )
        unique_sets_df = unique_sets_df.join(
            components_df.toDF("doc_id", "component"), "doc_id", "left"
        )
        unique_sets_df = unique_sets_df.join(
            link_counts_df, "fingerprint", "left"
        ).select(
            "fingerprint",
            F.ifnull("component", "doc_id").alias("component"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
        )
        result_df = look_up(
            summary_df, scratch.save(unique_sets_df), "fingerprint", "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.ifnull("component", "doc_id").alias("component_id"),
            F.zeroifnull("links").alias("n_links"),
        )
        return Scratch(spark).save(result_df)
