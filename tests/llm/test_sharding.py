"""Shard sizes are proportional to their weights, and rebalancing moves rows only as needed."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gatebook.llm.queries import document_shards, read_table
from gatebook.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    get_shard_id,
    add_shard,
    write_shards,
)
from tests.llm.support import collect_by_key, make_documents

NUM_KEYS = 40_000


def count_shard_moves(spark, old_tree, new_tree):
    """Count keys per (old shard, new shard) pair, including keys that do not move."""
    grouped = spark.range(NUM_KEYS).groupBy(
        get_shard_id(F.col("id"), old_tree), get_shard_id(F.col("id"), new_tree)
    )
    return {(old, new): count for old, new, count in grouped.count().collect()}


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [Shard(5, "a", "x", 1), Shard(2, "a", "x", 3), Shard(9, "a", "y", 2)]
    tree.append(Shard(0, "b", "x", 4))
    counts = count_shard_moves(spark, tree, [*tree, Shard(1, "b", "x", 0)])
    assert counts == pytest.approx(
        {(s.number,) * 2: NUM_KEYS * s.weight / 10 for s in tree}, rel=0.05
    )


def test_adding_region_moves_rows_only_to_new_region(spark):
    counts = count_shard_moves(spark, build_uniform_tree(8), build_uniform_tree(9))
    assert {new for old, new in counts if old != new} == {8}
    assert sum(counts[old, 8] for old in range(8)) == pytest.approx(
        NUM_KEYS / 9, rel=0.05
    )


@pytest.mark.parametrize("size", [1, 5, 8])
def test_adding_shard_to_existing_rack_moves_rows_only_to_new_shard(spark, size):
    tree = build_uniform_tree(size)
    for added_shard in (size, size + 1):
        old_tree = tree
        tree = add_shard(tree, "region-0", "rack-0")
        counts = count_shard_moves(spark, old_tree, tree)
        assert {new for old, new in counts if old != new} == {added_shard}
        num_moved = sum(counts[old, added_shard] for old in range(added_shard))
        assert num_moved == pytest.approx(NUM_KEYS / len(tree), rel=0.05)


def test_reweighting_within_rack_moves_rows_only_within_rack(spark):
    first, second, *others = tree = build_uniform_tree(8)
    counts = count_shard_moves(
        spark, tree, [first._replace(weight=0.5), second._replace(weight=1.5), *others]
    )
    assert {pair for pair in counts if pair[0] != pair[1]} == {(0, 1)}


def test_increasing_shard_weight_moves_rows_only_to_enclosing_subtrees(spark):
    first, *others = tree = build_uniform_tree(8)
    for old, new in count_shard_moves(spark, tree, [first._replace(weight=3), *others]):
        subtree_size = next(
            (size for size in (4, 2, 1) if old // size != new // size), None
        )
        assert subtree_size is None or new // subtree_size == 0


def test_assigns_slots_and_preserves_columns_for_edge_case_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (2, ""), (3, "x" * 500_000), (4, "a")]
    docs_df = make_documents(spark, rows, ["shard", "slot", "lane", "row", "before"])
    actual = assign_shards(docs_df, build_uniform_tree(8), key="text").collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert len({row.shard for row in actual if row.text == "a"}) == 1
    assert {(row.lane, row.row, row.before) for row in actual} == {("extra",) * 3}
    assert_contiguous_slots(actual)
    assert assign_shards(make_documents(spark, []), build_uniform_tree(8)).count() == 0


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "x", -1)], [Shard(0, "a", "x")] * 2]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        get_shard_id(F.col("id"), tree)


def test_written_shards_match_manifest_regardless_of_partitioning(
    spark, small_data, tmp_path
):
    docs_df = read_table(spark, small_data, "documents")
    write_shards(
        assign_shards(docs_df.repartition(5), build_uniform_tree(8)),
        str(tmp_path / "out"),
        10,
    )
    written = collect_by_key(spark.read.parquet(str(tmp_path / "out")), "doc_id")
    manifest = document_shards(spark, small_data).collect()
    assert len(written) == len(manifest) == docs_df.count()
    assert_contiguous_slots(manifest)
    for row in manifest:
        stored = written[row.doc_id]
        content = stored.text.encode()
        assert (row.shard, row.slot) == (stored.shard, stored.slot)
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        assert row.grown_shard in (row.shard, 8)
