"""Tests that skew-aware windows and salted joins match native results and distribute hot keys."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatebook.models.anomalies import badge_days
from gatebook.operators.medians import compute_exact_medians
from gatebook.operators.sessions import SWIPE_ORDER, pair_swipes
from gatebook.operators.skew import (
    ROWS_PER_SPLIT_POINT_SETTING,
    salted_join,
    with_preceding_max,
    with_lead,
    with_row_number,
)
from gatebook.reports.quality import repeated_events
from tests.samples import parse_time, days, random_swipes
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    frame,
    settings,
    write_inputs,
)

PARTITION_KEY = ["badge_id"]
CLUSTER_CONF = {
    ROWS_PER_SPLIT_POINT_SETTING: "50",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def baseline_window():
    return Window.partitionBy(*PARTITION_KEY).orderBy(*SWIPE_ORDER)


@pytest.fixture(params=[1, 20, 10**9], ids=["many_cuts", "few_cuts", "no_cuts"])
def events(spark, request):
    with settings(spark, {ROWS_PER_SPLIT_POINT_SETTING: str(request.param)}):
        yield frame(
            spark, "badge_events", random_swipes(3, 500, days(date(2026, 1, 5), 3))
        )


def test_lead_matches_native_window(events):
    columns = ["event_id", "event_type"]
    assert_same_rows(
        with_lead(events, PARTITION_KEY, SWIPE_ORDER, columns),
        events.select(
            "*", *(F.lead(column).over(baseline_window()) for column in columns)
        ),
    )


def test_lead_handles_exact_duplicate_rows(events):
    duplicated_df = events.union(events)
    assert_same_rows(
        with_lead(duplicated_df, PARTITION_KEY, SWIPE_ORDER, ["event_id"]),
        duplicated_df.select("*", F.lead("event_id").over(baseline_window())),
    )


def test_preceding_max_matches_native_window(events):
    preceding_window = baseline_window().rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        with_preceding_max(events, PARTITION_KEY, SWIPE_ORDER, "event_id", "highest"),
        events.select("*", F.max("event_id").over(preceding_window)),
    )


def test_row_number_and_count_match_native_window(events):
    rows_per_key = F.count("*").over(Window.partitionBy(*PARTITION_KEY))
    assert_same_rows(
        with_row_number(events, PARTITION_KEY, SWIPE_ORDER),
        events.select("*", F.row_number().over(baseline_window()), rows_per_key),
    )


def test_exact_medians_match_native_median(events):
    hours_df = events.select("*", F.hour("event_time").alias("hour"))
    assert_same_rows(
        compute_exact_medians(hours_df, "badge_id", ["hour"], "event_id"),
        hours_df.groupBy("badge_id").agg(F.median("hour")),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_native_join(events, how):
    lookup_df = (
        events.groupBy(*PARTITION_KEY).count().filter("count % 3 > 0 OR count > 50")
    )
    joined_df = salted_join(events, lookup_df, PARTITION_KEY, "event_id", how)
    assert_same_rows(joined_df, events.join(lookup_df, PARTITION_KEY, how))


def test_row_number_is_correct_at_max_split_point_search_depth(spark):
    df = spark.range(2000).selectExpr("string(id % 2) AS key", "id")
    with settings(
        spark,
        {ROWS_PER_SPLIT_POINT_SETTING: "1", "spark.sql.shuffle.partitions": "10000"},
    ):
        numbered_df = with_row_number(df, ["key"], ["id"]).select(
            "id", "position", "key_rows"
        )
        assert_same_rows(
            numbered_df, [(row_id, row_id // 2 + 1, 1000) for row_id in range(2000)]
        )


@pytest.fixture
def crowded(spark):
    """Yield skewed swipes, half of which share the same badge and timestamp."""
    with settings(spark, CLUSTER_CONF):
        yield spark.range(100_000).selectExpr(
            "id AS event_id",
            "if(id % 2 = 0, 'shared', string(id % 5000)) AS badge_id",
            "TIMESTAMP_NTZ '2026-01-05 08:00:00' AS event_time",
            "'IN' AS event_type",
        )


def largest_task_share(df, column):
    partition_counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count(column).alias("rows")
    )
    return partition_counts_df.agg(F.max("rows") / F.sum("rows")).first()[0]


def test_pairing_distributes_hot_key_across_tasks(crowded):
    assert largest_task_share(pair_swipes(crowded), "next_event_id") < 2 / 32


def test_salting_distributes_hot_key_across_tasks(crowded):
    joined_df = salted_join(
        crowded, crowded.groupBy(*PARTITION_KEY).count(), PARTITION_KEY, "event_id"
    )
    assert largest_task_share(joined_df, "count") < 2 / 32


@pytest.fixture
def copied(spark):
    """Yield 3,000 swipes, a third of them duplicates of one swipe, with rowsPerTask set to 100."""
    rows = random_swipes(
        4, 1900, days(date(2026, 1, 5), 12), [str(n) for n in range(40)]
    )
    rows += [(10**6 + n, *row[1:]) for n, row in enumerate(rows[:100])]
    rows += [
        (2 * 10**6 + n, "stuck", parse_time("01-05 08:00"), None) for n in range(1000)
    ]
    with settings(spark, {"spark.gatebook.rowsPerTask": "100"}):
        yield rows


def get_repartition_counts(df, capsys):
    df.explain()
    return re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_duplicate_swipes_are_grouped_with_bounded_task_size(
    spark, tmp_path, copied, capsys
):
    data_dir = write_inputs(tmp_path, badge_events=copied)
    result_df = repeated_events(spark, data_dir)
    assert get_repartition_counts(result_df, capsys) == ["31"]
    assert_matches_sql_definition(result_df, "repeated_events", data_dir)


def test_badge_days_deduplicates_swipes_with_bounded_task_size(spark, copied, capsys):
    swipes_df = frame(spark, "badge_events", copied)
    result_df = badge_days(swipes_df).select("badge_id", "date_id", "swipes")
    assert get_repartition_counts(result_df, capsys) == ["31", "31"]
    distinct_df = swipes_df.drop("event_id").distinct()
    assert_same_rows(
        result_df, distinct_df.groupBy("badge_id", F.to_date("event_time")).count()
    )
