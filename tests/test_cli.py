"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from gatebook import cli
from gatebook.catalog import get_jobs
from tests.samples import swipes
from tests.support import list_data_files, write_inputs


@pytest.fixture
def gatebook(spark, monkeypatch, capsys):
    """Return a CLI runner that uses the test Spark session and returns captured stdout."""
    monkeypatch.setattr(cli, "build_session", lambda cores, settings: spark)

    def run(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run


def test_list_shows_all_jobs_with_descriptions(gatebook):
    entries = [
        line.split() for line in gatebook("list").splitlines() if line.startswith(" ")
    ]
    assert [entry[0] for entry in entries] == list(get_jobs())
    assert all(len(entry) > 5 for entry in entries)


def test_job_parameters_are_parsed_as_typed_options():
    parse = cli.build_parser().parse_args
    args = parse(
        "run shared_fact_reload data --rerun-dates 2026-01-05 2026-01-06".split()
    )
    assert args.rerun_dates == [date(2026, 1, 5), date(2026, 1, 6)]
    assert args.warehouse_dir is None
    assert parse("run daily_fact_backfill data --last 2026-01-05".split()).last == date(
        2026, 1, 5
    )
    assert parse("run heavy_badges data --share 0.2".split()).share == 0.2
    assert parse("sql here query --conf a=b=c".split()).conf == [("a", "b=c")]
    with pytest.raises(SystemExit):
        parse("run daily_fact_load data --run-date tomorrow".split())


def test_load_compact_and_query_warehouse(gatebook, tmp_path, warehouse_dir):
    data_dir = write_inputs(
        tmp_path / "data",
        badge_events=swipes(A="01-05 08:00 IN"),
        event_inbox=swipes(2, A="01-05 09:30 OUT, 01-05 10:00 DENIED"),
    )
    assert "is_new" in gatebook(
        "run", "event_append", data_dir, "--warehouse-dir", warehouse_dir
    )
    gatebook("compact", warehouse_dir, "2026-01-01", "2026-01-31")
    assert len(list_data_files(f"{warehouse_dir}/badge_events.parquet")) == 1
    options = ["--warehouse-dir", warehouse_dir, "--run-date", "2026-01-05"]
    gatebook("run", "daily_fact_load", warehouse_dir, *options)
    assert "bad_type" in gatebook(
        "sql", warehouse_dir, "SELECT reason FROM quarantined_events"
    )

    statement = """
        SELECT total_hours, count(*) AS swipes
        FROM fact_attendance_daily JOIN src_badge_events USING (badge_id) GROUP BY ALL
    """
    gatebook(
        "sql",
        warehouse_dir,
        statement,
        "--output",
        tmp_path / "answer",
        "--format",
        "json",
    )
    (output_file,) = (tmp_path / "answer").glob("part-*")
    assert json.loads(output_file.read_text()) == {"total_hours": 1.5, "swipes": 2}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        gatebook("sql", warehouse_dir, statement, "--output", tmp_path / "answer")
