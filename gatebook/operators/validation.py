"""Validation rules for incoming rows.

Each ``validate_*`` function adds a ``reason``: the first rule the row fails, or null if valid.
Invalid values never raise an error. Strings are compared exactly, without trimming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gatebook.functions.barriers import evaluate_once
from gatebook.functions.dates import Period
from gatebook.functions.times import parse_time
from gatebook.operators.people import STUDENT, TEACHER
from gatebook.operators.sessions import IN, OUT
from gatebook.sources.schemas import SWIPE_RECORD

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _first_failed_rule(**rules: Column) -> Column:
    """Return the name of the first rule whose condition is true. Null passes, as in SQL CHECK."""
    return F.coalesce(
        *(F.when(is_violated, reason) for reason, is_violated in rules.items())
    )


def _has_invalid_event_type() -> Column:
    return ~F.col("event_type").isin(IN, OUT)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_invalid(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reason``."""
    return validated.filter(F.col("reason").isNotNull())


def validate_events(events: DataFrame) -> DataFrame:
    """Check that each parsed swipe has an ID, a badge, a time and a type of IN, OUT or null."""
    reason = _first_failed_rule(
        no_event_id=F.isnull("event_id"),
        no_badge=F.isnull("badge_id"),
        no_time=F.isnull("event_time"),
        bad_type=_has_invalid_event_type(),
    )
    return events.withColumn("reason", reason)


def validate_visits(visits: DataFrame) -> DataFrame:
    """Check that each visit has a badge and both timestamps."""
    reason = _first_failed_rule(
        no_badge=F.isnull("badge_id"),
        no_in_time=F.isnull("in_time"),
        no_out_time=F.isnull("out_time"),
    )
    return visits.withColumn("reason", reason)


def validate_roster(roster: DataFrame) -> DataFrame:
    """Check that each roster row has a badge and a person type of student or teacher."""
    person_type = F.col("person_type")
    reason = _first_failed_rule(
        no_badge=F.isnull("badge_id"),
        bad_person_type=person_type.isNull() | ~person_type.isin(STUDENT, TEACHER),
    )
    return roster.withColumn("reason", reason)


def _with_parsed_event_time(swipes: DataFrame) -> DataFrame:
    renamed = swipes.withColumnRenamed("event_time", "event_time_text")
    return renamed.withColumn(
        "event_time", evaluate_once(parse_time("event_time_text"))
    )


def validate_text_swipes(swipes: DataFrame) -> DataFrame:
    """Validate text swipes, parsing ``event_time`` and keeping the string as ``event_time_text``."""
    reason = _first_failed_rule(
        no_badge=F.isnull("badge_id"),
        bad_time=F.isnull("event_time"),
        bad_type=_has_invalid_event_type(),
    )
    return _with_parsed_event_time(swipes).withColumn("reason", reason)


def parse_swipe_log(log: DataFrame, period: Period | None = None) -> DataFrame:
    """Parse text swipes, keeping those with a badge and valid timestamp, of any event type."""
    if period is not None:
        # Valid timestamps sort lexicographically, so this filter can be pushed down before parsing.
        bounds = f"{period.first}T00:00:00", f"{period.last}T23:59:59"
        log = log.filter(F.col("event_time").between(*bounds))
    parsed = _with_parsed_event_time(log.filter(F.col("badge_id").isNotNull()))
    return parsed.filter(F.col("event_time").isNotNull()).select(*log.columns)


def validate_swipe_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each swipe ``line``. Anything but a single JSON object is ``corrupt``."""
    # from_json ignores content after the first value. To detect it, wrap the line in an array and
    # append a sentinel, which is the second element only if the line is exactly one complete value.
    sentinel = F.xxhash64("line").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "line", F.lit(',{"badge_id":"'), sentinel, F.lit('"}]')
    )
    items = F.from_json(wrapped_json, ArrayType(SWIPE_RECORD), STRICT_JSON_OPTIONS)
    is_well_formed = (F.size("items") == 2) & (
        F.get("items", 1)["badge_id"] == sentinel
    )
    records = (
        lines.withColumn("items", evaluate_once(items))
        .withColumn("record", F.when(is_well_formed, F.get("items", 0)))
        .select(*lines.columns, F.isnull("record").alias("is_corrupt"), "record.*")
    )
    reason = F.when(F.col("is_corrupt"), "corrupt").otherwise(F.col("reason"))
    return validate_text_swipes(records).withColumn("reason", reason).drop("is_corrupt")
