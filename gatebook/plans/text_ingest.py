"""Parse text swipe data into typed tables. Every input row is either accepted or quarantined."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.functions.times import parse_time
from gatebook.operators.validation import (
    validate_swipe_lines,
    validate_text_swipes,
    filter_invalid,
    filter_valid,
)
from gatebook.plans.deliveries import (
    delivery_table_spec,
    quarantine,
    quarantine_table_spec,
)
from gatebook.session import run_together
from gatebook.sources import schemas
from gatebook.sources.folders import validate_folder_name
from gatebook.sources.inputs import read_input, read_swipe_lines
from gatebook.sources.schemas import LONG, TEXT, TIME, schema
from gatebook.sources.scratch import Scratch
from gatebook.sources.warehouse import Warehouse

ACCEPTED = "accepted"
# Delivery name for a full load: the input contains all rows to date and overwrites the previous run.
FULL_INPUT_DELIVERY = "all"

_TYPED_SWIPE_FIELDS = {
    "badge_id": TEXT,
    "person_type": TEXT,
    "event_time": TIME,
    "event_type": TEXT,
}
LOG_EVENTS = delivery_table_spec(
    "log_events", schema(event_id=LONG, **_TYPED_SWIPE_FIELDS)
)
FILE_EVENTS = delivery_table_spec(
    "file_events", schema(line_id=LONG, file_name=TEXT, **_TYPED_SWIPE_FIELDS)
)
QUARANTINED_LOG = quarantine_table_spec("log", schemas.SWIPE_LOG)
QUARANTINED_LINES = quarantine_table_spec("lines", schemas.SWIPE_LINES)


def ingest_log(
    warehouse: Warehouse, log: DataFrame, delivery: str = FULL_INPUT_DELIVERY
) -> DataFrame:
    """Validate and write a text log, and return the stored rows with a ``status`` column."""
    events_table = warehouse.table(LOG_EVENTS)
    quarantine_table = warehouse.table(QUARANTINED_LOG)
    validated = validate_text_swipes(log)
    invalid_raw = filter_invalid(validated).withColumn(
        "event_time", F.col("event_time_text")
    )
    run_together(
        warehouse.spark,
        partial(
            events_table.replace_partition,
            filter_valid(validated),
            validate_folder_name(delivery),
        ),
        partial(quarantine, quarantine_table, invalid_raw, delivery),
    )

    columns = schemas.SWIPE_LOG.names
    accepted = events_table.read([delivery]).select(
        *columns, F.lit(ACCEPTED).alias("status")
    )
    quarantined = quarantine_table.read([delivery]).withColumn(
        "event_time", parse_time("event_time")
    )
    return accepted.union(quarantined.select(*columns, "reason"))


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, delivery: str = FULL_INPUT_DELIVERY
) -> DataFrame:
    """Ingest JSON lines and return each line's ``status``, with parsed fields for accepted lines."""
    events_table = warehouse.table(FILE_EVENTS)
    quarantine_table = warehouse.table(QUARANTINED_LINES)
    invalid_line = F.when(F.isnotnull("reason"), F.col("line"))
    with Scratch(warehouse.spark) as scratch:
        # Parsing costs far more than materializing the result, so parse once for both tables.
        validated = scratch.save(
            validate_swipe_lines(lines).withColumn("line", invalid_line)
        )
        run_together(
            warehouse.spark,
            partial(
                events_table.replace_partition,
                filter_valid(validated),
                validate_folder_name(delivery),
            ),
            partial(quarantine, quarantine_table, filter_invalid(validated), delivery),
        )

    status = F.lit(ACCEPTED).alias("status")
    accepted = events_table.read([delivery]).select(
        "line_id", status, *_TYPED_SWIPE_FIELDS
    )
    quarantined = quarantine_table.read([delivery]).select(
        "line_id", F.col("reason").alias("status")
    )
    return accepted.unionByName(quarantined, allowMissingColumns=True)


def swipe_log_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delivery: str = FULL_INPUT_DELIVERY,
) -> DataFrame:
    """Ingest the swipe log, quarantining rows with no badge, an unparseable time or an unknown type."""
    log = read_input(spark, data_dir, "swipe_log")
    return ingest_log(Warehouse(spark, warehouse_dir), log, delivery)


def swipe_file_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delivery: str = FULL_INPUT_DELIVERY,
) -> DataFrame:
    """Parse badge reader JSON lines into typed swipes, quarantining malformed and invalid lines."""
    lines = read_swipe_lines(spark, data_dir)
    return ingest_lines(Warehouse(spark, warehouse_dir), lines, delivery)
