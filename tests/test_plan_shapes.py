"""Tests for the physical plan properties that jobs need in order to scale on a cluster."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from gatebook.catalog import get_jobs
from gatebook.functions.dates import Period
from gatebook.operators.sessions import (
    find_boundary_badges,
    get_period_and_boundary_swipes,
)
from gatebook.plans.events import import_events
from gatebook.sources.inputs import read_dated_events
from gatebook.sources.scratch import Scratch
from gatebook.sources.warehouse import Warehouse
from tests.samples import swipes
from tests.support import frame, settings

LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "10000",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_reports_avoid_nested_loop_joins_and_python_udfs(spark, empty_data, capsys):
    def explain(report):
        report(spark, empty_data).explain()

    with settings(spark, LARGE_CLUSTER_CONF), ThreadPoolExecutor(8) as pool:
        list(pool.map(explain, get_jobs("reports").values()))
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == len(get_jobs("reports"))
    assert not re.findall(
        ".*(?:CartesianProduct|NestedLoopJoin|EvalPython|InPandas).*", plans
    )


def test_pairing_shuffles_and_sorts_swipes_once(spark, small_data, plan_of):
    plan = plan_of(get_jobs()["session_days"](spark, small_data), "simple")
    assert len(re.findall(r"- (Exchange|Sort|Window) ", plan)) == 3


def test_weekly_rule_comparison_pairs_swipes_once(spark, small_data, plan_of):
    plan = plan_of(get_jobs()["legacy_weekly_differences"](spark, small_data), "simple")
    assert plan.count("- Window ") == 1 and "FullOuter" not in plan


def test_short_period_reload_prunes_partitions_and_filters_history(
    spark, warehouse_dir, plan_of
):
    events_df = frame(
        spark, "badge_events", swipes(A="01-05 08:00 IN, 02-05 08:00 OUT")
    )
    import_events(Warehouse(spark, warehouse_dir), events_df)
    period = Period(date(2026, 2, 5), date(2026, 2, 5))
    stored_df = read_dated_events(spark, warehouse_dir)
    boundary_badges_df = find_boundary_badges(stored_df, period)
    assert re.search("PartitionFilters: .*>= 2026-02-05", plan_of(boundary_badges_df))
    with Scratch(spark) as scratch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = plan_of(
            get_period_and_boundary_swipes(
                stored_df, period, scratch.save(boundary_badges_df)
            ),
            "simple",
        )
    assert plan.index("partial_max") < plan.index("BroadcastHashJoin")
