"""Sharding by a weighted hash tree of regions, racks and shards, based on Weil et al. (SC 2006).

Each row is routed from the root to a leaf. At each level, every child is scored as
``-ln(u) / weight``, where ``u`` is a hash of the row's key and the child's name. The lowest score
wins, so a child is selected with probability proportional to its weight. A child's score does not
depend on its siblings, so when weights change, rows move only into or out of the reweighted
subtrees, never between two unchanged ones.

However, rows that move into a region are distributed across all its shards. To move rows only to a
new shard, wherever it is placed, the shard can start a *generation*: a separate tree alongside the
existing one, as in Honicky and Miller (IPDPS 2004). A row's generation is selected first, using
the same scoring.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatebook.llm.frames import hash_uniform

CHILDREN_TYPE = "array<array<struct<node: int, name: string, weight: double>>>"
# Total hash buckets (lanes) across all shards. Slots are numbered per lane, so no task has to sort
# a whole shard.
LANES = 1 << 16


class Shard(NamedTuple):
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


def build_uniform_tree(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    rack_ids = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(shard_id, f"region-{rack_id // racks_per_region}", f"rack-{rack_id}")
        for shard_id, rack_id in enumerate(rack_ids)
    ]


def add_shard(
    tree: Sequence[Shard], region: str, rack: str, weight: float = 1.0
) -> list[Shard]:
    """Return the tree with a shard added in a new generation, so rows move only to that shard."""
    shard_id = max(shard.number for shard in tree) + 1
    return [
        *tree,
        Shard(
            shard_id, region, rack, weight, max(shard.generation for shard in tree) + 1
        ),
    ]


def get_shard_id(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Shards with weight 0 are never selected."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Every shard needs a number of its own")
    if not all(0 <= shard.weight < math.inf for shard in tree):
        raise ValueError("Weights must be finite and not negative")
    active_shards = (shard for shard in sorted(tree) if shard.weight)
    leaf_weights = {
        (s.generation, s.region, s.rack, s.number): s.weight for s in active_shards
    }
    if not leaf_weights:
        raise ValueError("At least one shard must have a weight")

    def score_child(child: Column) -> Column:
        score = -F.log(hash_uniform(key, child["name"])) / child.weight
        return F.struct(score, child.node.alias("node"))

    node, parent_indices = F.lit(0), {(): 0}
    for depth in (1, 2, 3, 4):
        weights = Counter()
        for path, weight in leaf_weights.items():
            weights[path[:depth]] += weight
        children = [[] for _ in parent_indices]
        for index, (path, weight) in enumerate(weights.items()):
            child = {"node": index, "name": json.dumps(path), "weight": weight}
            children[parent_indices[path[:-1]]].append(child)
        candidates = F.from_json(F.lit(json.dumps(children)), CHILDREN_TYPE)[node]
        node = F.array_min(F.transform(candidates, score_child)).node
        parent_indices = {path: index for index, path in enumerate(weights)}
    return F.from_json(
        F.lit(json.dumps([path[-1] for path in parent_indices])), "array<int>"
    )[node]


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on the key and the tree, so ``key="text"`` co-locates identical texts.
    Null is treated like any other key. Slots are ordered by a hash of ``row_id``, which shuffles
    each shard deterministically. Duplicate rows get separate slots. Existing ``shard`` and ``slot``
    columns are replaced and all others are preserved. Empty input produces empty output.
    """
    df = df.drop("shard", "slot")
    bucketed_df = df.select(
        F.struct("*").alias("row"),
        get_shard_id(F.col(key), tree).alias("shard"),
        F.pmod(F.xxhash64(row_id), F.lit(max(LANES // len(tree), 1))).alias("lane"),
    )
    lanes_df = bucketed_df.groupBy("shard", "lane").count()
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    lanes_df = lanes_df.select("shard", "lane", lane_offset.alias("before"))
    rank_in_lane = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy(F.col("row")[row_id])
    )
    ranked_df = bucketed_df.withColumn("place", rank_in_lane - 1).join(
        F.broadcast(lanes_df), ["shard", "lane"]
    )
    return ranked_df.select(
        "row.*", "shard", (F.col("before") + F.col("place")).alias("slot")
    )


def write_shards(
    sharded_df: DataFrame, path: str, slots_per_chunk: int = 50_000
) -> None:
    """Write Parquet to a new directory, partitioned by shard. Large shards span multiple tasks."""
    chunk_id = F.floor(F.col("slot") / slots_per_chunk)
    sorted_df = sharded_df.repartition("shard", chunk_id).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
