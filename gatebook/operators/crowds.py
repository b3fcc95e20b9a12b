"""Find links among near-identical cohorts on dense time keys without materializing the pairs.

Each cohort's array of time keys is replicated to every key that could be the first it shares with
a partner. For each key, cohorts are compared in a tiled self-join, and a pair is counted only at
its first shared key. Comparisons are quadratic in the cohorts per key, but shuffled and saved data
is not: each task emits one count and one edge per cohort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.functions.barriers import evaluate_once
from gatebook.operators.components import connected_components
from gatebook.operators.keys import with_surrogate_ids
from gatebook.operators.skew import salted_join, get_shuffle_partitions
from gatebook.sources.scratch import Scratch

TIME_KEY_COLUMNS = ["date_id", "in_second", "out_second"]
COHORTS_PER_BLOCK = 1024
# A time key is encoded as one integer whose value modulo DATE_SLOTS uniquely identifies its date.
DATE_SLOTS = 2**22


def _entries(time_keys: DataFrame, min_dates: int, scratch: Scratch) -> DataFrame:
    """Return a row per cohort and candidate first key (``moment``), with all its keys as ``moments``."""
    key_ids = with_surrogate_ids(
        time_keys.select(*TIME_KEY_COLUMNS).distinct(), "number", TIME_KEY_COLUMNS
    )
    encoded_key = F.col("number") * DATE_SLOTS + F.pmod(
        F.unix_date("date_id"), F.lit(DATE_SLOTS)
    )
    sorted_keys = F.sort_array(
        F.collect_list(F.struct(encoded_key.alias("moment"), "crowd"))
    )
    cohorts = salted_join(time_keys, key_ids, TIME_KEY_COLUMNS, "cohort").groupBy(
        "cohort", "size"
    )
    cohorts = scratch.save(
        cohorts.agg(sorted_keys.alias("own")).filter(F.size("own") >= min_dates)
    )
    prefix_keys = F.slice("own", 1, F.size("own") - min_dates + 1)
    all_keys = F.col("own.moment").alias("moments")
    return cohorts.select("cohort", "size", all_keys, F.inline(prefix_keys))


def _aggregate_partners(
    entries: DataFrame, min_dates: int, *, across_groups: bool
) -> DataFrame:
    """Return each cohort's ``partners`` count and the smallest ``other_group`` among its partners."""
    # Having more tiles than tasks would replicate rows without adding parallelism.
    num_blocks = F.least(
        F.ceil(F.col("crowd") / COHORTS_PER_BLOCK),
        F.lit(math.isqrt(get_shuffle_partitions(entries)) + 1),
    )
    cohort_block = F.pmod(F.xxhash64("cohort"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    candidates = entries.select(
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("cohort", "size", "moments", "group")
        ),
        "moment",
        cohort_block.alias("column"),
        all_blocks.alias("row"),
    )
    pairs = entries.select("*", cohort_block.alias("row"), all_blocks.alias("column"))
    pairs = pairs.join(candidates.hint("merge"), ["moment", "row", "column"])
    if across_groups:
        pairs = pairs.filter("group <> other_group")
    pairs = pairs.withColumn(
        "shared", evaluate_once(F.array_intersect("moments", "other_moments"))
    )
    shared_dates = F.array_distinct(
        F.transform("shared", lambda time_key: time_key % DATE_SLOTS)
    )
    links = pairs.filter(
        (F.array_min("shared") == F.col("moment")) & (F.size(shared_dates) >= min_dates)
    )
    is_self_link = (F.col("cohort") == F.col("other_cohort")).cast("int")
    return links.groupBy("cohort", "group").agg(
        F.sum(F.col("other_size") - is_self_link).alias("partners"),
        F.min(F.nullif("other_group", F.col("group"))).alias("other_group"),
    )


def find_dense_links(
    time_keys: DataFrame, min_dates: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return edges that preserve the link graph's connectivity, and per-cohort ``partners`` counts.

    ``time_keys`` has one row per ``cohort`` and time key, with the cohort's ``size`` and the key's
    cohort count as ``crowd``. Each iteration merges every group with another it is linked to, which
    at least halves the number of groups that still have external links.
    """
    entries = _entries(time_keys, min_dates, scratch)
    singletons = entries.withColumn("group", F.col("cohort"))
    neighbors = counts = scratch.save(
        _aggregate_partners(singletons, min_dates, across_groups=False)
    )
    groups = counts.select("cohort", "group").limit(0)
    while not (edges := neighbors.select("group", "other_group").dropna()).isEmpty():
        groups = connected_components(groups.union(edges), scratch).toDF(
            "cohort", "group"
        )
        grouped = entries.join(groups, "cohort")
        neighbors = scratch.save(
            _aggregate_partners(grouped, min_dates, across_groups=True)
        )
    return groups, counts.filter("partners > 0").select("cohort", "partners")
