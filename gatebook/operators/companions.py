"""Detect badges that repeatedly swipe in and out together.

A session's *time key* is its IN and OUT times, truncated to the second. Two badges are linked if
they share time keys on enough dates. Most time keys belong to one badge and are filtered out early,
but a drill or a bulk entry can put many badges on one key, where a self-join would be too costly.

The algorithm runs in levels over *cohorts* of badges with identical time keys, starting with one
cohort per badge. Each level compares cohorts only on *sparse* keys, which few cohorts share, and
then removes those keys. Cohorts whose remaining *dense* keys are identical are merged, and those
with too few dates left are dropped. A large group thus reduces to a few cohorts, whose links are
counted by multiplying their sizes. Every link is found at exactly one level.

When only dense keys remain, a final level counts their links as described in ``crowds``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatebook.functions.times import (
    MICROS_PER_SECOND,
    to_date,
    day_start,
    micros_between,
    to_whole_units,
)
from gatebook.operators.components import connected_components
from gatebook.operators.crowds import (
    COHORTS_PER_BLOCK,
    TIME_KEY_COLUMNS,
    find_dense_links,
)
from gatebook.operators.skew import salted_join
from gatebook.sources.scratch import Scratch

PAIR_COLUMNS = ["cohort", "other"]
# A time key shared by more cohorts than this is dense and is deferred to a later level.
SMALL_COHORT_COUNT = 16
# Maximum dense time keys to collect into an array per cohort. A shared card may exceed this.
LISTED_MOMENTS = 4096


def _seconds_since_day_start(time_col: str) -> Column:
    return to_whole_units(
        micros_between(day_start("in_time"), time_col), MICROS_PER_SECOND
    )


def _get_badge_time_keys(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        F.col("badge_id").alias("cohort"),
        F.lit(1).cast("long").alias("size"),
        to_date("in_time").alias("date_id"),
        _seconds_since_day_start("in_time").alias("in_second"),
        _seconds_since_day_start("out_time").alias("out_second"),
    ).distinct()


def _filter_shared_time_keys(time_keys: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep time keys shared by at least two badges, adding their cohort count as ``crowd``."""
    time_keys = scratch.save(time_keys)
    key_counts = (
        time_keys.groupBy(*TIME_KEY_COLUMNS)
        .agg(F.count("*").alias("crowd"), F.sum("size").alias("badges"))
        .filter("badges > 1")
    )
    return scratch.save(
        salted_join(time_keys, key_counts.drop("badges"), TIME_KEY_COLUMNS, "cohort")
    )


def _get_co_occurrence_dates(time_keys: DataFrame, is_probe: Column) -> DataFrame:
    """Collect the ``dates`` with a shared time key per cohort pair where either matches ``is_probe``."""
    time_keys = time_keys.withColumn("asks", is_probe)
    # Split dense time keys into blocks to spread the join across tasks.
    num_blocks = F.ceil(F.col("crowd") / COHORTS_PER_BLOCK)
    probes = time_keys.filter("asks").withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    candidates = time_keys.select(
        F.col("cohort").alias("other"),
        F.col("size").alias("other_size"),
        F.col("asks").alias("other_asks"),
        *TIME_KEY_COLUMNS,
        F.pmod(F.xxhash64("cohort"), num_blocks).alias("block"),
    )
    return (
        probes.join(candidates, [*TIME_KEY_COLUMNS, "block"])
        .filter("cohort < other OR NOT other_asks OR (cohort = other AND size > 1)")
        .groupBy(*PAIR_COLUMNS, "size", "other_size")
        .agg(F.collect_set("date_id").alias("dates"))
    )


def _find_sparse_key_links(
    pairs: DataFrame, dense_keys: DataFrame, min_dates: int
) -> DataFrame:
    """Return the linked pairs that do not reach ``min_dates`` on ``dense_keys`` alone."""
    dense_matches = (
        salted_join(pairs.select(*PAIR_COLUMNS), dense_keys, ["cohort"], "other")
        .join(
            dense_keys.withColumnRenamed("cohort", "other"),
            ["other", *TIME_KEY_COLUMNS],
            "left_semi",
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.collect_set("date_id").alias("crowded_dates"))
    )
    dense_dates = F.coalesce("crowded_dates", F.array())
    return pairs.join(dense_matches, PAIR_COLUMNS, "left").filter(
        (F.size(dense_dates) < min_dates)
        & (F.size(F.array_union("dates", dense_dates)) >= min_dates)
    )


def _count_partners(links: DataFrame) -> DataFrame:
    """For each cohort, count the other badges that each of its members is linked to."""
    is_self_link = F.col("cohort") == F.col("other")
    forward = links.select(
        "cohort", (F.col("other_size") - is_self_link.cast("int")).alias("partners")
    )
    backward = links.filter(~is_self_link).select("other", "size")
    return (
        forward.union(backward)
        .groupBy("cohort")
        .agg(F.sum("partners").alias("partners"))
    )


def _build_cohort_merge_map(
    dense_keys: DataFrame, min_dates: int, scratch: Scratch
) -> DataFrame:
    """Map each cohort that can still be linked to the ``merged`` cohort with the same time keys.

    Key sets are compared by two independent 64-bit checksums to avoid collecting them into arrays.
    """
    checksum_cols = ["checksum_a", "checksum_b"]
    checksums = [
        F.sum(F.xxhash64(F.lit(name), *TIME_KEY_COLUMNS).cast("decimal(20,0)")).alias(
            name
        )
        for name in checksum_cols
    ]
    cohorts = scratch.save(
        dense_keys.groupBy("cohort", "size")
        .agg(*checksums, F.count_distinct("date_id").alias("dates"))
        .filter(F.col("dates") >= min_dates)
    )
    merged = cohorts.groupBy(*checksum_cols).agg(
        F.min("cohort").alias("merged"), F.sum("size").alias("merged_size")
    )
    merge_map = salted_join(cohorts, merged, checksum_cols, "cohort")
    return scratch.save(merge_map.select("cohort", "merged", "merged_size"))


def _expand_cohorts_to_badges(
    cohorts: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Expand each cohort to one row per member badge. Before any merge, a cohort is one badge."""
    if members is None:
        return cohorts.withColumn("badge_id", F.col("cohort"))
    return salted_join(members, cohorts, ["cohort"], "badge_id")


def _link_dense_cohorts(
    shared_keys: DataFrame, min_dates: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the edges and per-cohort ``partners`` counts when all time keys are dense."""
    hot_cohorts = (
        shared_keys.groupBy("cohort").count().filter(F.col("count") > LISTED_MOMENTS)
    )
    shared_keys = scratch.save(
        salted_join(shared_keys, hot_cohorts, ["cohort"], "in_second", "left")
    )
    is_hot = F.isnotnull("count")
    links = scratch.save(
        _get_co_occurrence_dates(shared_keys, is_hot).filter(
            F.size("dates") >= min_dates
        )
    )
    edges, counts = find_dense_links(shared_keys.filter(~is_hot), min_dates, scratch)
    return links.select(*PAIR_COLUMNS).union(edges), _count_partners(links).union(
        counts
    )


def _iter_link_levels(
    time_keys: DataFrame, min_dates: int, scratch: Scratch
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield, per level, the cohort links and each linked badge's cohort and ``partners`` count."""
    shared_keys = _filter_shared_time_keys(time_keys, scratch)
    members = None
    while True:
        sparse_keys = shared_keys.filter(F.col("crowd") <= SMALL_COHORT_COUNT)
        dense_keys = shared_keys.filter(F.col("crowd") > SMALL_COHORT_COUNT).drop(
            "crowd"
        )
        is_last_level = dense_keys.isEmpty()
        if members is not None and not is_last_level and sparse_keys.isEmpty():
            edges, counts = _link_dense_cohorts(shared_keys, min_dates, scratch)
            yield edges, _expand_cohorts_to_badges(counts, members)
            return
        pairs = _get_co_occurrence_dates(sparse_keys, F.lit(True))
        if is_last_level:
            linked_pairs = pairs.filter(F.size("dates") >= min_dates)
        else:
            linked_pairs = _find_sparse_key_links(
                scratch.save(pairs), dense_keys, min_dates
            )
        links = scratch.save(linked_pairs.select(*PAIR_COLUMNS, "size", "other_size"))
        yield links.select(*PAIR_COLUMNS), _expand_cohorts_to_badges(
            _count_partners(links), members
        )
        if is_last_level:
            return

        merge_map = _build_cohort_merge_map(dense_keys, min_dates, scratch)
        members = scratch.save(
            _expand_cohorts_to_badges(merge_map, members).selectExpr(
                "badge_id", "merged AS cohort"
            )
        )
        representatives = merge_map.filter("cohort = merged").selectExpr(
            "cohort", "merged_size AS size"
        )
        remaining_keys = salted_join(
            dense_keys.drop("size"), representatives, ["cohort"], "in_second"
        )
        shared_keys = _filter_shared_time_keys(remaining_keys, scratch)


def find_companion_groups(sessions: DataFrame, min_dates: int = 3) -> DataFrame:
    """Group the badges that share time keys with another badge on at least ``min_dates`` dates.

    ``group_id`` is the smallest badge id in the connected component, ``group_size`` is the number
    of badges in it, and ``linked_badges`` is the badge's number of direct links.
    """
    spark = sessions.sparkSession
    with Scratch(spark) as scratch:
        links, linked_badges = zip(
            *_iter_link_levels(_get_badge_time_keys(sessions), min_dates, scratch)
        )
        linked = reduce(DataFrame.unionByName, linked_badges)
        # A cohort's id is one of its badge ids, and that badge represents it in the graph.
        edges = reduce(DataFrame.union, links, linked.select("badge_id", "cohort"))
        groups = connected_components(edges, scratch).toDF("badge_id", "group_id")
        partner_counts = linked.groupBy("badge_id").agg(
            F.sum("partners").alias("linked_badges")
        )
        # Use a separate Scratch, since only this small table must outlive the call.
        badges = Scratch(spark).save(groups.join(partner_counts, "badge_id"))
    group_sizes = badges.groupBy("group_id").agg(F.count("*").alias("group_size"))
    with_sizes = salted_join(badges, group_sizes, ["group_id"], "badge_id")
    return with_sizes.select("badge_id", "group_id", "group_size", "linked_badges")
