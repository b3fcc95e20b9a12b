"""Tests that streaming tables match a full rebuild after every batch, regardless of restarts."""

from datetime import date, timedelta
from functools import partial

from gatebook.catalog import get_jobs
from gatebook.definitions import load_statement
from gatebook.plans.events import QUARANTINED_EVENTS
from gatebook.session import run_together
from gatebook.sources.inputs import stream_input
from gatebook.sources.table import Table
from gatebook.sources.warehouse import Warehouse
from gatebook.streaming.counters import DAY_COUNTS, PRESENCE, maintain_daily_counts
from gatebook.streaming.ingest import stream_event_ingest
from tests.samples import (
    BADGES,
    parse_time,
    generate_edge_case_tables,
    days,
    random_swipes,
    swipes,
)
from tests.support import (
    add_file,
    assert_matches_sql_definition,
    list_data_files,
    to_sorted_rows,
    run_sql,
    write_inputs,
)

PAIRING_STREAMS = ["stream_sessions", "stream_daily_fact", "stream_missing_out_alerts"]
COUNTING_STREAMS = [
    "stream_events_per_day",
    "stream_presence",
    "stream_department_arrivals",
]


def feed(spark, folder, names, batches, with_stops=None):
    """Write each batch in turn, then restart the named streams and verify their output."""
    data_dir = str(folder / "data")

    def run_and_verify_stream(name):
        run = partial(get_jobs()[name], spark, data_dir, str(folder / name))
        result_df = with_stops(run, str(folder / name))[0] if with_stops else run()
        assert_matches_sql_definition(result_df, name, data_dir)

    for batch in batches:
        add_file(data_dir, "badge_events", batch)
        run_together(spark, *(partial(run_and_verify_stream, name) for name in names))


def test_streams_handle_out_of_order_swipes(spark, tmp_path):
    tables = generate_edge_case_tables()
    write_inputs(
        tmp_path / "data", students=tables["students"], teachers=tables["teachers"]
    )
    badges = BADGES + [f"rare-{n}" for n in range(150)]
    rows = random_swipes(8, 900, days(date(2026, 1, 28), 8), badges)
    early_rows = [row for row in rows[:500] if row[2].month == 1]
    remaining = [row for row in rows if row not in early_rows]
    batches = [[], early_rows, remaining[:400], [], remaining[400:-20], remaining[-20:]]
    feed(spark, tmp_path, PAIRING_STREAMS + COUNTING_STREAMS, batches)


def test_interrupted_batches_are_replayed_without_loss_or_duplicates(
    spark, tmp_path, with_stops
):
    write_inputs(tmp_path / "data")
    first_batch = swipes(
        closed_late="01-29 08:00 IN, 01-29 09:00 OUT, 01-29 22:00 IN",
        broken_late="01-30 08:00 IN, 02-02 08:00 OUT",
        opened_late="02-01 10:00 OUT",
        silent="02-02 09:00 IN",
    )
    second_batch = swipes(
        100,
        closed_late="02-01 03:00 OUT",
        broken_late="02-01 12:00 IN",
        opened_late="01-31 10:00 IN",
        same_hour="02-02 09:30 IN, 02-03 07:00 IN",
    )
    feed(
        spark,
        tmp_path,
        PAIRING_STREAMS + COUNTING_STREAMS,
        [first_batch, second_batch],
        with_stops,
    )


def test_on_time_batch_skips_historical_partitions(spark, tmp_path, monkeypatch):
    write_inputs(tmp_path / "data")
    history = swipes(
        A="01-05 08:00 IN, 01-06 08:00 IN, 01-06 09:00 OUT, 03-02 08:00 IN, 03-03 08:00 IN",
        B="01-05 08:00 IN",
        C="03-03 08:00 IN, 03-03 09:00 OUT",
    )
    feed(spark, tmp_path, PAIRING_STREAMS, [history])
    files_read, original_read = [], Table.read

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        if partitions is not None or "/streams/" in table.folder.path:
            files_read.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    feed(
        spark,
        tmp_path,
        PAIRING_STREAMS,
        [swipes(100, A="03-03 17:00 OUT", B="03-03 18:00 IN")],
    )
    assert files_read
    assert not [path for path in files_read if "=2026-01-" in path]


def test_late_swipe_reads_only_adjacent_partitions_for_its_badge(
    spark, tmp_path, dates_read
):
    write_inputs(tmp_path / "data")
    unrelated_swipes = [
        (1000 + n, "daily", parse_time("01-01 08:00") + timedelta(days=n), "IN")
        for n in range(70)
    ]
    history = swipes(
        A="01-05 08:00, 01-12 08:00 OUT, 01-12 20:00 IN, 01-14 08:00 OUT, 02-20 08:00"
    )
    feed(spark, tmp_path, PAIRING_STREAMS, [unrelated_swipes + history])
    run_late_batch = partial(
        feed, spark, tmp_path, PAIRING_STREAMS, [swipes(100, A="01-10 22:00 IN")]
    )
    # The alert stream also reads the two latest dates to check whether a day has just ended.
    assert dates_read(run_late_batch) == {"01-10", "01-12", "01-14", "03-10", "03-11"}


def test_presence_appends_only_badges_in_batch_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gatebook.streaming.counters.BATCHES_PER_COMPACTION", 3)
    write_inputs(tmp_path / "data")
    table = Warehouse(spark, str(tmp_path / "stream_presence")).table(PRESENCE)
    initial_batch = [(n, str(n), parse_time("01-05 08:00"), "IN") for n in range(200)]
    feed(spark, tmp_path, ["stream_presence"], [initial_batch])
    files_before = list_data_files(table.folder.path)
    feed(
        spark,
        tmp_path,
        ["stream_presence"],
        [[(200, "7", parse_time("01-05 09:00"), "OUT")]],
    )
    assert (
        files_before < list_data_files(table.folder.path)
        and table.read().count() == 201
    )
    feed(
        spark,
        tmp_path,
        ["stream_presence"],
        [[(201, "8", parse_time("01-05 07:00"), "OUT")]],
    )
    assert table.read().count() == 200


def test_ingest_deduplicates_event_ids_across_batches(
    spark, tmp_path, warehouse_dir, with_stops
):
    tables = generate_edge_case_tables()
    inbox = tables["event_inbox"]
    data_dir = write_inputs(tmp_path / "data", badge_events=tables["badge_events"])
    run = partial(stream_event_ingest, spark, data_dir, warehouse_dir)
    add_file(data_dir, "event_inbox", inbox[:60])
    run()
    add_file(data_dir, "event_inbox", inbox[60:])
    added_rows = to_sorted_rows(with_stops(run, warehouse_dir)[0])
    expected = to_sorted_rows(run_sql(data_dir, load_statement("appended_events")))
    assert sorted(row[0] for row in added_rows) == sorted(row[0] for row in expected)
    assert all(row in inbox and None not in row[:3] for row in added_rows)
    assert {row[3] for row in added_rows} <= {"IN", "OUT", None}
    rejected_df = Warehouse(spark, warehouse_dir).table(QUARANTINED_EVENTS).read()
    assert_matches_sql_definition(
        rejected_df.drop("delivery"), "rejected_events", data_dir
    )


def test_stream_can_run_continuously(spark, tmp_path, warehouse_dir):
    data_dir = write_inputs(tmp_path / "data")
    warehouse = Warehouse(spark, warehouse_dir)
    for first_id in (1, 100):
        add_file(
            data_dir,
            "badge_events",
            swipes(first_id, A="01-05 08:00 IN, 01-06 08:00 OUT"),
        )
    stream_df = stream_input(spark, data_dir, "badge_events", files_per_batch=1)
    query = maintain_daily_counts(stream_df, warehouse).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql_definition(
        warehouse.table(DAY_COUNTS).read(), "stream_events_per_day", data_dir
    )
