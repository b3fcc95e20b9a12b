"""Tests for reading inputs in each supported file format."""

import gzip
import json

import pytest

from gatebook.plans.text_ingest import QUARANTINED_LINES, swipe_file_ingest
from gatebook.reports.sessions import visit_overlap_hours
from gatebook.sources.inputs import CSV_DIALECT, read_input
from gatebook.sources.warehouse import Warehouse
from tests.samples import parse_time
from tests.support import assert_same_rows, frame

VISITS = [
    (
        ' "quoted", padded ',
        parse_time("03-08 02:30:00.000001"),
        parse_time("03-08 04:30:00.000001"),
    ),
    ("", parse_time("06-03 08:00"), None),
    (None, None, parse_time("06-03 08:00")),
]


@pytest.mark.parametrize("kind", ["parquet", "orc", "csv", "json"])
def test_rows_round_trip_in_each_format(spark, tmp_path, kind):
    options = {**CSV_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    frame(spark, "visits", VISITS * 2).write.save(
        f"{tmp_path}/visits.{kind}", kind, **options
    )
    assert_same_rows(read_input(spark, str(tmp_path), "visits"), VISITS * 2)
    hours = visit_overlap_hours(spark, str(tmp_path)).select(
        "booked_hours", "present_hours"
    )
    assert_same_rows(hours, [(4.0, 2.0)])


# These malformed files are synthetic test data.
@pytest.mark.parametrize(
    "text",
    ["badge_id,out_time,in_time\nA,,\n", "badge_id,in_time,out_time\nA,yesterday,\n"],
    ids=["swapped_columns", "unreadable_time"],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "visits.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_input(spark, str(tmp_path), "visits").collect()


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no students"):
        read_input(spark, str(tmp_path), "students")


def test_ingests_raw_swipe_files_and_quarantines_corrupt_lines(
    spark, tmp_path, warehouse_dir
):
    valid_line = json.dumps(
        {"badge_id": "Zoé", "event_time": "2026-01-05T08:00:00", "event_type": "IN"}
    )
    swipe_dir = tmp_path / "swipe_files"
    swipe_dir.mkdir()
    # The truncated line is synthetic test data.
    (swipe_dir / "north.jsonl").write_text(f"{valid_line}\n{valid_line[:20]}\n")
    (swipe_dir / "south.jsonl.gz").write_bytes(
        gzip.compress(f"{valid_line}\r\n".encode())
    )

    lines = swipe_file_ingest(spark, str(tmp_path), warehouse_dir)
    accepted = ("accepted", "Zoé", None, parse_time("01-05 08:00"), "IN")
    assert_same_rows(
        lines.drop("line_id"), [accepted, accepted, ("corrupt", *[None] * 4)]
    )
    assert lines.select("line_id").distinct().count() == 3
    quarantined = Warehouse(spark, warehouse_dir).table(QUARANTINED_LINES).read()
    assert_same_rows(
        quarantined.select("file_name", "line"), [("north.jsonl", valid_line[:20])]
    )
