"""Early warning model for students at risk of low attendance.

A logistic regression trained on all earlier months predicts low attendance in a month from the
days present in the preceding weeks. No data from the target month or later leaks into the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.dates import Period
from gatebook.operators.calendars import collect_swipe_dates
from gatebook.operators.presence import get_daily_arrivals
from gatebook.sources.inputs import read_input
from gatebook.sources.scratch import Scratch

# Each feature counts days present in an inclusive range, given in days before the month starts.
LOOKBACKS = {
    "week_1": (1, 7),
    "week_2": (8, 14),
    "weeks_3_4": (15, 28),
    "weeks_5_8": (29, 56),
}


def get_training_months(swipe_dates: Sequence[date], target: Period) -> list[Period]:
    """Return the months before ``target`` that have swipes and a full lookback history.

    Dates before the first swipe would look like absences for every student, so months with a
    partial history are used only as a fallback when no month qualifies.
    """
    month_starts = sorted(
        {day.replace(day=1) for day in swipe_dates if day < target.first}
    )
    max_lookback = max(last for _, last in LOOKBACKS.values())
    covered = [
        day for day in month_starts if (day - min(swipe_dates)).days >= max_lookback
    ]
    return [Period.month(day.year, day.month) for day in covered or month_starts[1:]]


def _aggregate_month_features(month: Period) -> Column:
    days_before = F.date_diff(F.lit(month.first), "date_id")
    return F.struct(
        F.lit(month.first).alias("month"),
        F.count_if(month.contains("date_id")).alias("days_present"),
        *(
            F.count_if(days_before.between(*bounds)).alias(name)
            for name, bounds in LOOKBACKS.items()
        ),
    )


def build_monthly_features(
    students: DataFrame, events: DataFrame, months: Sequence[Period]
) -> DataFrame:
    """Compute ``days_present`` and the lookback features per student and ``month``."""
    attendance = (
        students.select("badge_id")
        .distinct()
        .join(get_daily_arrivals(events), "badge_id", "left")
    )
    features = attendance.groupBy("badge_id").agg(
        F.array(*map(_aggregate_month_features, months)).alias("months")
    )
    return features.select("badge_id", F.inline("months"))


def fit_risk_model(examples: DataFrame, scratch: Scratch) -> Column:
    """Fit on examples labelled ``is_low`` and return the predicted risk as a column expression.

    Identical examples are aggregated into one weighted row. The features are small counts, so the
    training set stays small regardless of the number of students.
    """
    features = {name: F.sqrt(name) for name in LOOKBACKS}
    weighted_examples = scratch.save(examples.groupBy(*LOOKBACKS, "is_low").count())
    label_counts = dict(weighted_examples.groupBy("is_low").sum("count").collect())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2))

    training = weighted_examples.withColumns(
        {**features, "label": F.col("is_low").cast("double")}
    )
    training = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training)
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-5).fit(
        training
    )
    terms = zip(model.coefficients, features.values())
    logit = sum(
        (float(weight) * feature for weight, feature in terms), F.lit(model.intercept)
    )
    return F.round(1 / (1 + F.exp(-logit)), 6)


def low_attendance_risk(
    spark: SparkSession,
    data_dir: str,
    year: int = 2026,
    month: int = 5,
    min_days: int = 5,
) -> DataFrame:
    """Return each student's risk of attending under ``min_days`` days in a month, and the outcome."""
    scratch = Scratch(spark)
    target = Period.month(year, month)
    events = read_input(spark, data_dir, "badge_events")
    months = [target, *get_training_months(collect_swipe_dates(events), target)]
    examples = build_monthly_features(
        read_input(spark, data_dir, "students"), events, months
    )
    examples = scratch.save(
        examples.withColumn("is_low", F.col("days_present") < min_days)
    )
    is_target = F.col("month") == target.first
    risk = fit_risk_model(examples.filter(~is_target), scratch).alias("risk")
    return examples.filter(is_target).select("badge_id", "days_present", "is_low", risk)
