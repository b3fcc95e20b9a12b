"""Approximate nearest neighbours using multiprobe LSH, reranked by exact Euclidean distance.

Each vector is indexed in one bucket per hash table, and each query probes a sequence of buckets per
table. Buckets are hashed into cells, and a shuffle co-locates each cell's index entries and probes.
Skewed cells are split into blocks on both sides, which bounds task size without dropping
candidates. Candidates from all tables are then merged into the top k for each query.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook.llm.arrays import (
    from_binary,
    mix64,
    concat_ranges,
    find_run_offsets,
    to_binary,
)
from gatebook.llm.frames import look_up, sample_by_hash
from gatebook.llm.stable_hashing import HashTables, fit_tables
from gatebook.llm.tasks import Batches, map_groups, map_partitions
from gatebook.sources.scratch import Scratch

# Approximate number of vector components per block of a cell.
BLOCK_VALUES = 1 << 20
VECTOR_BATCH_SIZE = 256


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.ifnull(F.abs(value) < float("inf"), F.lit(False))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    df = df.filter(is_valid & F.col("vec_id").isNotNull())
    return df.select(F.col("vec_id").cast("long"), "embedding")


def _prepare_search_inputs(
    vectors_df: DataFrame, queries_df: DataFrame, k: int, scratch: Scratch
) -> tuple:
    """Return the materialised candidates and queries, and the dimension they are zero-padded to.

    Identical candidate vectors are limited to the ``k + 1`` lowest ids, as no others can rank.
    """
    combined_df = _filter_valid_vectors(vectors_df).withColumn("asks", F.lit(False))
    combined_df = combined_df.union(
        _filter_valid_vectors(queries_df).withColumn("asks", F.lit(True))
    )
    dimensions = combined_df.agg(F.max(F.size("embedding"))).first()[0] or 1
    zeros = F.array_repeat(F.lit(0), dimensions - F.size("embedding"))
    padded = F.concat("embedding", zeros.cast(combined_df.schema["embedding"].dataType))
    combined_df = combined_df.withColumn("embedding", padded).distinct()
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors_df = (
        combined_df.filter("NOT asks")
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
    )
    saved_dfs = (
        scratch.save(df.select("vec_id", "embedding"))
        for df in (vectors_df, combined_df.filter("asks"))
    )
    return *saved_dfs, dimensions


def _assign_to_cells(
    tables: HashTables, cells: int, probing: bool, batches: Batches
) -> Batches:
    """Yield one row per vector and cell, with the ``buckets`` it occupies or probes there."""
    for batch in batches:
        for start in range(0, len(batch), VECTOR_BATCH_SIZE):
            rows = batch[start : start + VECTOR_BATCH_SIZE]
            hash_fn = tables.probe_sequences if probing else tables.buckets
            buckets = hash_fn(_to_matrix(rows["embedding"])).reshape(len(rows), -1)
            cell_ids = mix64(buckets.view(np.uint64)).view(np.int64) % cells
            row_cell_keys = (np.arange(len(rows))[:, None] * cells + cell_ids).ravel()
            order = np.argsort(row_cell_keys, kind="stable")
            run_offsets = find_run_offsets(row_cell_keys[order])
            row_indices, cell_ids = np.divmod(
                row_cell_keys[order][run_offsets[:-1]], cells
            )
            packed_buckets = to_binary(buckets.ravel()[order], run_offsets)
            assigned_rows = rows.take(row_indices).append_column(
                "cell", pa.array(cell_ids)
            )
            yield assigned_rows.append_column("buckets", packed_buckets)


def _rerank_block(k: int, block: pa.RecordBatch) -> dict:
    """Return each query's ``k`` nearest neighbours among the entries in its probed buckets."""
    block = block.sort_by([("asks", "ascending"), ("vec_id", "ascending")])
    ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(block["embedding"])
    buckets, offsets = from_binary(block["buckets"], np.int64)
    num_entries = block["asks"].false_count
    order = np.argsort(buckets[: offsets[num_entries]])
    entry_buckets = buckets[order]
    entry_rows = np.searchsorted(offsets, order, "right") - 1
    results = [(ids[:0], ids[:0], np.empty(0))]
    for query_idx in range(num_entries, len(block)):
        probed_buckets = buckets[offsets[query_idx] : offsets[query_idx + 1]]
        starts, stops = (
            np.searchsorted(entry_buckets, probed_buckets, side)
            for side in ("left", "right")
        )
        candidates = np.sort(entry_rows[concat_ranges(starts, stops - starts)])
        candidates = candidates[find_run_offsets(candidates)[:-1]]
        candidates = candidates[ids[candidates] != ids[query_idx]]
        distances = np.sqrt(
            np.square(vectors[candidates] - vectors[query_idx]).sum(axis=1)
        )
        id_offsets = find_run_offsets(ids[candidates])[:-1]
        distances = np.minimum.reduceat(distances, id_offsets)
        top_k = np.argsort(distances, kind="stable")[:k]
        results.append(
            (
                np.full(len(top_k), ids[query_idx]),
                ids[candidates[id_offsets[top_k]]],
                distances[top_k],
            )
        )
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def _search_cells(
    entries_df: DataFrame, visits: DataFrame, k: int, block: int, scratch: Scratch
) -> DataFrame:
    """Match query probes to index entries by ``cell`` and return the top ``k`` per query."""
    df = entries_df.withColumn("asks", F.lit(False)).union(
        visits.withColumn("asks", F.lit(True))
    )
    is_query = F.col("asks")
    cells_df = df.groupBy("cell").agg(
        F.ceil(F.count_if(is_query) / block).alias("visitor_blocks"),
        F.ceil(F.count_if(~is_query) / block).alias("entry_blocks"),
    )
    cells_df = scratch.save(cells_df.filter("visitor_blocks > 0 AND entry_blocks > 0"))
    num_blocks = F.col("visitor_blocks"), F.col("entry_blocks")
    salt = F.pmod(
        F.xxhash64("vec_id"), F.when(is_query, num_blocks[0]).otherwise(num_blocks[1])
    )
    other_salts = F.sequence(
        F.lit(0), F.when(is_query, num_blocks[1]).otherwise(num_blocks[0]) - 1
    )
    df = look_up(df, cells_df, "cell", "vec_id").withColumn(
        "other", F.explode(other_salts)
    )
    other_salt = F.col("other")
    tile = F.when(is_query, salt * num_blocks[1] + other_salt).otherwise(
        other_salt * num_blocks[1] + salt
    )
    df = df.select("cell", tile.alias("tile"), "asks", "vec_id", "embedding", "buckets")
    schema = "query_id long, vec_id long, score double"
    candidates_df = map_groups(df, ["cell", "tile"], partial(_rerank_block, k), schema)
    merged_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked_df = merged_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _search_exact(
    vectors_df: DataFrame, queries_df: DataFrame, k: int, block: int, scratch: Scratch
) -> DataFrame:
    """Run a blockwise brute-force search by assigning all vectors to a single bucket."""
    single_bucket = {"cell": F.lit(0), "buckets": F.lit(bytes(8))}
    return _search_cells(
        vectors_df.withColumns(single_bucket),
        queries_df.withColumns(single_bucket),
        k,
        block,
        scratch,
    )


def _get_ground_truth_pairs(
    vectors_df: DataFrame, queries_df: DataFrame, neighbours_df: DataFrame
) -> list[pa.Array]:
    """Collect the query and neighbour vectors for each row of a small search result."""
    query_vectors_df = neighbours_df.join(
        queries_df.toDF("query_id", "asked"), "query_id"
    )
    pairs_df = vectors_df.join(F.broadcast(query_vectors_df), "vec_id").select(
        "asked", "embedding"
    )
    return [column.combine_chunks() for column in pairs_df.toArrow()]


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    tables: int = 6,
    target_recall: float = 0.97,
    tuning_queries: int = 128,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id, embedding``; other columns are ignored. A query never matches a row
    with its own id. The score is the exact distance, with ties broken by the lower id. Every row is
    indexed. The hash tables are tuned to reach ``target_recall`` on the true neighbours of at most
    ``tuning_queries`` queries. Queries with fewer than ``k`` candidates fall back to exact search.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or
    non-finite value. Shorter vectors are zero-padded. Rows with the same id are deduplicated,
    keeping the minimum distance. The result is empty if either input is empty.
    """
    with Scratch(vectors_df.sparkSession) as scratch:
        vectors_df, queries_df, dimensions = _prepare_search_inputs(
            vectors_df, queries_df, k, scratch
        )
        block_size = max(BLOCK_VALUES // dimensions, 1)
        sample_df = scratch.save(sample_by_hash(queries_df, "vec_id", tuning_queries))
        query_vectors, true_neighbours = _get_ground_truth_pairs(
            vectors_df,
            sample_df,
            _search_exact(vectors_df, sample_df, k, block_size, scratch),
        )
        if len(query_vectors):
            hash_tables = fit_tables(
                _to_matrix(query_vectors),
                _to_matrix(true_neighbours),
                tables,
                target_recall,
            )
        else:
            hash_tables = HashTables.drawn(tables, 1, dimensions, 1.0)

        num_cells = 2 * vectors_df.count() * tables // block_size + 1
        schema = f"{vectors_df.schema.toDDL()}, cell long, buckets binary"
        entries_df = map_partitions(
            vectors_df, partial(_assign_to_cells, hash_tables, num_cells, False), schema
        )
        probes_df = map_partitions(
            queries_df, partial(_assign_to_cells, hash_tables, num_cells, True), schema
        )
        neighbours_df = scratch.save(
            _search_cells(entries_df, probes_df, k, block_size, scratch)
        )

        complete_ids_df = neighbours_df.filter(F.col("rank") == k).select("query_id")
        fallback_queries_df = scratch.save(
            queries_df.join(complete_ids_df.toDF("vec_id"), "vec_id", "anti")
        )
        if not fallback_queries_df.isEmpty():
            exact_df = _search_exact(
                vectors_df, fallback_queries_df, k, block_size, scratch
            )
            neighbours_df = neighbours_df.join(
                complete_ids_df, "query_id", "semi"
            ).union(exact_df)
        return Scratch(vectors_df.sparkSession).save(neighbours_df)
