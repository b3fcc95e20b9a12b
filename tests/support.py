"""Helpers to write test inputs and compare Spark results with expected rows or DuckDB queries."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gatebook.definitions import load_statement
from gatebook.sources.schemas import INPUTS


def to_arrow_table(table_name, rows):
    schema = INPUTS[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, table_name, rows):
    """Create a DataFrame from rows using the input table's schema."""
    return spark.createDataFrame(to_arrow_table(table_name, rows), INPUTS[table_name])


def add_file(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_inputs(data_dir, **tables):
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table_name in INPUTS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def list_data_files(directory):
    """Return relative paths of Parquet files under a directory. Rewritten files get new names."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, statement):
    """Run a SQL statement against the input tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in INPUTS:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list to a deterministically sorted list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _same_value(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql_definition(result, name, data_dir):
    """Assert that column names, types and rows match the output of the SQL definition ``name``."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, load_statement(name))
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, expected {expected_schema}"
    assert_same_rows(actual, expected)
