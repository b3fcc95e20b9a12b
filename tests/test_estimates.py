"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import math
import sys
from collections import defaultdict
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest

from gatebook.definitions import load_statement
from gatebook.functions.dates import Period
from gatebook.models.anomalies import unusual_badge_days
from gatebook.models.forecast import department_hours_forecast
from gatebook.models.profiles import FEATURE_COLUMNS, attendance_profiles
from gatebook.models.risk import low_attendance_risk, get_training_months
from gatebook.models.stays import missing_out_estimate
from gatebook.reports.sketches import approx_active_badges, approx_session_quantiles
from gatebook.session import run_together
from tests.samples import parse_time
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    write_inputs,
)

# (model job, SQL definition of its exact columns, prediction column, maximum prediction)
MODELS = [
    (attendance_profiles, "badge_habits", "profile", 4),
    (missing_out_estimate, "stays_to_estimate", "estimated_hours", sys.float_info.max),
    (low_attendance_risk, "may_attendance", "risk", 1),
    (department_hours_forecast, "forecast_days", "forecast_hours", 24 * 1000),
]


def copy_data_as_of(cutoff_date, data_dir, output_dir):
    """Copy students, holidays and the events before ``cutoff_date`` to ``output_dir``."""
    queries = {name: f"FROM {name}" for name in ("students", "holidays")}
    queries["badge_events"] = f"FROM badge_events WHERE event_time < '{cutoff_date}'"
    return write_inputs(
        output_dir,
        **{n: to_sorted_rows(run_sql(data_dir, q)) for n, q in queries.items()},
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_models_match_sql_definitions_and_predict_within_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)

    def check_model(job, definition, prediction_col, maximum):
        result = job(spark, data_dir).toArrow()
        assert_matches_sql_definition(
            result.drop_columns(prediction_col), definition, data_dir
        )
        assert all(
            0 <= value <= maximum for value in result[prediction_col].to_pylist()
        )

    run_together(spark, *(partial(check_model, *model) for model in MODELS))


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_approx_active_badges_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    approx_rows = to_sorted_rows(approx_active_badges(spark, data_dir))
    exact_rows = to_sorted_rows(run_sql(data_dir, load_statement("active_badges")))
    assert [row[0] for row in approx_rows] == [row[0] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[1:] == pytest.approx(exact_row[1:], rel=0.05)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    for role, department, hours in to_sorted_rows(
        run_sql(data_dir, load_statement("session_lengths"))
    ):
        groups[role, department].append(hours)
    for role, department, count, *quantiles in to_sorted_rows(
        approx_session_quantiles(spark, data_dir)
    ):
        durations = sorted(groups.pop((role, department)))
        assert count == len(durations)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]
    assert not groups


def test_profiles_form_compact_clusters(spark, medium_data):
    badges = attendance_profiles(spark, medium_data).toArrow().to_pandas()
    features = (badges[FEATURE_COLUMNS] - badges[FEATURE_COLUMNS].mean()) / badges[
        FEATURE_COLUMNS
    ].std(ddof=0)
    centroids = features.groupby(badges.profile).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        squared_distances[np.arange(len(badges)), badges.profile].sum()
        <= 0.5 * features.size
    )
    assert (squared_distances.argmin(axis=1) == badges.profile).mean() >= 0.9


def test_stay_estimates_outperform_median_baseline(spark, medium_data):
    sessions = run_sql(medium_data, load_statement("sessions_strict")).to_pandas()
    median = sessions.session_hours[sessions.out_time < "2026-05-01"].median()
    estimates = missing_out_estimate(spark, medium_data).toArrow().to_pandas().dropna()
    mae = (estimates.estimated_hours - estimates.actual_hours).abs().mean()
    assert mae <= 0.85 * (median - estimates.actual_hours).abs().mean()


def test_stay_estimates_ignore_durations_after_training_cutoff(spark, tmp_path):
    def estimate_stays(dir_name, holdout_hours):
        starts = [parse_time("04-25 20:00") + timedelta(days=day) for day in range(14)]
        ends = [start + timedelta(hours=1) for start in starts[:5]]
        ends += [start + timedelta(hours=holdout_hours) for start in starts[5:]]
        rows = [(n, "A", time, "IN") for n, time in enumerate(starts)]
        rows += [(100 + n, "A", time, "OUT") for n, time in enumerate(ends)]
        rows += [(200, "unseen", parse_time("05-03 04:00"), "IN")]
        data_dir = write_inputs(tmp_path / dir_name, badge_events=rows)
        return missing_out_estimate(spark, data_dir).select(
            "in_event_id", "estimated_hours"
        )

    expected = [(event_id, 1.0) for event_id in (*range(6, 14), 200)]
    assert_same_rows(estimate_stays("short", 5), expected)
    assert_same_rows(estimate_stays("long", 9), expected)


def test_stay_estimate_matches_constant_multi_day_history(spark, tmp_path):
    starts = [parse_time("02-01 08:00") + timedelta(days=7 * week) for week in range(6)]
    rows = [(n, "A", start, "IN") for n, start in enumerate(starts)]
    rows += [(10 + n, "A", starts[n] + timedelta(hours=72), "OUT") for n in range(5)]
    (estimate,) = missing_out_estimate(
        spark, write_inputs(tmp_path, badge_events=rows)
    ).collect()
    assert estimate.estimated_hours == 72


def test_forecast_learns_holiday_effect_from_distant_history(spark, tmp_path):
    starts = [
        parse_time("05-15 08:00") - timedelta(days=days_ago) for days_ago in range(230)
    ]
    past_holiday = starts[200].date()
    next_holiday = date(2026, 5, 20)
    rows = [(n, "A", start, "IN") for n, start in enumerate(starts)]
    ends = [
        start + timedelta(hours=2 if start.date() == past_holiday else 8)
        for start in starts
    ]
    rows += [(1000 + n, "A", end, "OUT") for n, end in enumerate(ends)]
    tables = {
        "students": [(1, "A", "Ann", "Law", "1")],
        "holidays": [(past_holiday, None), (next_holiday, None)],
    }
    forecast = department_hours_forecast(
        spark, write_inputs(tmp_path, badge_events=rows, **tables)
    )
    for row in forecast.collect():
        assert row.forecast_hours == pytest.approx(
            2 if row.date_id == next_holiday else 8
        )


def test_risk_trains_on_all_months_with_full_lookback():
    swipe_dates = Period(date(2025, 1, 10), date(2026, 5, 20)).dates()
    months = get_training_months(swipe_dates, Period.month(2026, 5))
    assert (months[0], months[-1]) == (Period.month(2025, 4), Period.month(2026, 4))
    assert len(months) == 13


def test_risk_meets_auc_threshold_without_data_leakage(spark, medium_data, tmp_path):
    scores = low_attendance_risk(spark, medium_data).toArrow()
    students = scores.to_pandas()
    num_positive = students.is_low.sum()
    num_negative = (~students.is_low).sum()
    positive_rank_sum = students.risk.rank()[students.is_low].sum()
    assert (positive_rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.85
    cutoff_scores = low_attendance_risk(
        spark, copy_data_as_of("2026-05-01", medium_data, tmp_path)
    )
    assert_same_rows(
        cutoff_scores.select("badge_id", "risk"), scores.select(["badge_id", "risk"])
    )


def test_forecast_outperforms_mean_baseline_without_data_leakage(
    spark, medium_data, tmp_path
):
    forecast = department_hours_forecast(spark, medium_data).toArrow()
    history = defaultdict(list)
    for department, day, hours in to_sorted_rows(
        run_sql(medium_data, load_statement("department_days"))
    ):
        if day < date(2026, 5, 16):
            history[department].append(hours)
    rows = to_sorted_rows(forecast)
    error = sum(abs(estimate - actual) for _, _, actual, estimate in rows)
    assert error <= 0.75 * sum(
        abs(np.mean(history[name]) - actual) for name, _, actual, _ in rows
    )
    cutoff_dir = copy_data_as_of("2026-05-16", medium_data, tmp_path)
    cutoff_forecast = department_hours_forecast(spark, cutoff_dir).drop("actual_hours")
    assert_same_rows(cutoff_forecast, forecast.drop_columns("actual_hours"))


def test_swapped_badges_are_flagged_as_anomalies(spark, medium_data, tmp_path):
    events = to_sorted_rows(run_sql(medium_data, "FROM badge_events"))
    swap_day = date(2026, 2, 10)
    active_badges = sorted(
        {badge for _, badge, time, _ in events if time.date() == swap_day}
    )
    badge_mapping = dict(zip(active_badges, active_badges[7:] + active_badges[:7]))
    swapped_events = [
        (
            event_id,
            badge_mapping[badge] if time.date() == swap_day else badge,
            time,
            event_type,
        )
        for event_id, badge, time, event_type in events
    ]
    anomalies = unusual_badge_days(
        spark, write_inputs(tmp_path, badge_events=swapped_events)
    )
    flagged_dates = [day for (day,) in to_sorted_rows(anomalies.select("date_id"))]
    other_days = {
        (badge, time.date()) for _, badge, time, _ in events if time.date() != swap_day
    }
    assert flagged_dates.count(swap_day) / len(active_badges) >= 0.4
    assert (len(flagged_dates) - flagged_dates.count(swap_day)) / len(
        other_days
    ) <= 0.02


def test_anomaly_detection_uses_per_badge_baselines(spark, tmp_path):
    stays = {("day_worker", day): [(8 + day % 3 / 4, 8)] for day in range(20)}
    stays |= {("night_worker", day): [(2, 4)] for day in range(20)}
    stays |= {
        ("newcomer", 0): [(8, 8)],
        ("newcomer", 1): [(8, 8)],
        ("newcomer", 2): [(22, 1)],
    }
    stays["day_worker", 5] = [(2, 8)]
    stays["day_worker", 9] = [(8 + hour, 0.5) for hour in range(8)]
    stays["night_worker", 3] = [(2, 18)]
    stays["night_worker", 4] *= 10
    stays |= {("at_midnight", day): [(0.25, 0.125)] for day in range(20)}
    stays["at_midnight", 7] = [(23.75, 0.125)]
    swipes = [
        (badge, parse_time("02-01 00:00") + timedelta(days=day, hours=hour), event_type)
        for (badge, day), visits in stays.items()
        for start, duration in visits
        for hour, event_type in ((start, "IN"), (start + duration, "OUT"))
    ]
    data_dir = write_inputs(
        tmp_path, badge_events=[(n, *row) for n, row in enumerate(swipes)]
    )
    anomalies = unusual_badge_days(spark, data_dir).select(
        "badge_id", "date_id", "measure", "observed"
    )
    expected = [
        ("day_worker", date(2026, 2, 6), "arrival_hour", 2.0),
        ("day_worker", date(2026, 2, 10), "swipes", 16.0),
        ("night_worker", date(2026, 2, 4), "span_hours", 18.0),
    ]
    assert_same_rows(anomalies, expected)
