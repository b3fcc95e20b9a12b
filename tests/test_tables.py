"""Tests for table writes: overwrite scope, unaffected partitions and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gatebook.session import run_together
from gatebook.sources.schemas import INT, TEXT, schema
from gatebook.sources.scratch import CHECKPOINT_SETTING, Scratch, get_checkpoint_root
from gatebook.sources.table import Table, TableSpec
from gatebook.sources.warehouse import Warehouse
from tests.support import assert_same_rows, list_data_files, settings

SPEC = TableSpec(
    "notes", schema(id=INT, note=TEXT, part=INT), key=("id",), partition="part"
)
STORED_ROWS = [(1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", 3)]


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SPEC.schema)


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def table(warehouse, notes):
    table = warehouse.table(SPEC)
    table.replace_all(notes(*STORED_ROWS))
    return table


def list_partition_files(table, partition):
    return list_data_files(Path(table.folder.path) / f"part={partition}")


def test_new_table_is_empty_with_expected_schema(warehouse):
    df = warehouse.table(SPEC).read()
    assert df.schema == SPEC.schema
    assert df.isEmpty()


def test_insert_absent_skips_existing_keys(table, notes):
    table.insert_absent(notes((1, "other", 3), (5, "e", 1)))
    assert_same_rows(table.read(), [*STORED_ROWS, (5, "e", 1)])


def test_replace_all_drops_old_partitions(table, notes):
    table.replace_all(notes((9, "z", 2)))
    assert_same_rows(table.read(), [(9, "z", 2)])


def test_replace_partitions_clears_target_partitions_without_new_rows(table, notes):
    files_before = list_partition_files(table, 3)
    assert table.replace_partitions(notes((9, "z", 1)), [1, 2, 7]) == {"1"}
    assert_same_rows(table.read(), [(9, "z", 1), (4, "d", 3)])
    assert list_partition_files(table, 3) == files_before


def test_failed_partition_overwrite_preserves_existing_rows(table, notes):
    bad_df = notes((9, "z", 1)).withColumn(
        "note", F.raise_error(F.lit("no good")).cast("string")
    )
    with pytest.raises(Exception, match="no good"):
        table.replace_partitions(bad_df, [1, 2])
    assert_same_rows(table.read(), STORED_ROWS)


def test_merge_rewrites_only_affected_partitions(table, notes):
    files_before = list_partition_files(table, 3)
    table.merge(notes((1, "new", 1), (5, "e", 4)), removals=notes((3, "c", 2)))
    assert_same_rows(
        table.read(), [(1, "new", 1), (2, "b", 1), (4, "d", 3), (5, "e", 4)]
    )
    assert list_partition_files(table, 3) == files_before


def test_merge_copies_large_files_without_shuffle(spark, table, notes, writes, capsys):
    df = spark.range(40_000).selectExpr(
        "int(nullif(id, 0)) id", "'a' note", "int(id % 2) part"
    )
    table.merge(df.limit(0), removals=notes(*STORED_ROWS))
    table.append(df)
    table.merge(
        notes((None, "new", 0), (1, "new", 1), (-1, "e", 4)),
        removals=notes((2, "a", 0)),
    )
    unchanged_rows = [(row_id, "a", row_id % 2) for row_id in range(3, 40_000)]
    assert_same_rows(
        table.read(), [(None, "new", 0), (1, "new", 1), (-1, "e", 4), *unchanged_rows]
    )
    dict(writes)[table.folder.path].explain()
    assert "Exchange" not in capsys.readouterr().out


def test_merge_interrupted_during_copy_loses_no_rows(
    warehouse, table, notes, monkeypatch
):
    def clear_partition_and_fail(self, rows, partitions):
        self.replace_partition(notes(), 1)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", clear_partition_and_fail)
        table.merge(notes((1, "new", 1)))
    assert_same_rows(warehouse.table(SPEC).read(), [(1, "new", 1), *STORED_ROWS[1:]])


def test_completed_merge_is_not_reapplied(warehouse, table, notes):
    table.merge(notes((1, "new", 1)))
    table.replace_all(notes((9, "z", 1)))
    assert_same_rows(warehouse.table(SPEC).read(), [(9, "z", 1)])


def test_compaction_reduces_file_count_and_preserves_rows(table, notes):
    table.insert_absent(notes((5, "e", 1)))
    assert len(list_partition_files(table, 1)) == 2
    table.compact([1, 7])
    assert len(list_partition_files(table, 1)) == 1
    assert_same_rows(table.read(), [*STORED_ROWS, (5, "e", 1)])


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "int(id) AS id", "md5(string(id)) AS note", "if(id % 1000 = 0, 2, 1) AS part"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        table.replace_all(skewed_df)
    assert len(list_partition_files(table, 1)) == 8
    assert len(list_partition_files(table, 2)) == 1


def test_run_together_waits_for_all_actions_before_raising(spark, table, notes):
    with pytest.raises(ZeroDivisionError):
        run_together(
            spark, lambda: 1 / 0, lambda: table.replace_all(notes((9, "z", 1)))
        )
    assert_same_rows(table.read(), [(9, "z", 1)])


def test_once_skips_only_steps_completed_with_same_run_id(warehouse):
    executed_run_ids = []
    with pytest.raises(ZeroDivisionError):
        warehouse.once("monday", "load", lambda: 1 / 0)
    for run_id in ("monday", "monday", "tuesday", None, None):
        warehouse.once(run_id, "load", lambda: executed_run_ids.append(run_id))
    assert executed_run_ids == ["monday", "tuesday", None, None]


@pytest.mark.parametrize("run_id", ["", "..", "a/b", "_hidden"])
def test_once_rejects_path_unsafe_run_id(warehouse, run_id):
    with pytest.raises(ValueError):
        warehouse.once(run_id, "load", print)


def test_scratch_cleans_up_only_its_own_directory(spark):
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert scratch.path.startswith(get_checkpoint_root(spark))
        assert scratch.save(spark.range(3)).count() == 3
    assert not scratch.exists()
    assert other_scratch.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    spark_stub = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared/"}, sparkContext=context
    )
    assert get_checkpoint_root(spark_stub) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
