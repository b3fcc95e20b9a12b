"""Readers for a data directory, where each input is a file or directory named ``<name>.<format>``.

The warehouse uses the same layout, so reports can use it as their data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatebook.sources.folders import Folder
from gatebook.sources.schemas import INPUTS
from gatebook.sources.scratch import Scratch

# Standard CSV as exported by databases. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reader options per format, in lookup order. Rows that do not match the declared schema fail the
# job, since they would otherwise be silently read as nulls.
FORMATS = {
    "parquet": {},
    "orc": {},
    # With a nullValue that never occurs in the data, an empty field is null but a quoted one is "".
    "csv": {
        **CSV_DIALECT,
        "nullValue": "\0",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}
# Directory of raw badge reader files, used when there is no swipe_lines table.
SWIPE_FILES = "swipe_files"


def input_format(spark: SparkSession, data_dir: str, table_name: str) -> str | None:
    """Return the file format of a table in ``data_dir``, or ``None`` if the table is missing."""
    folder = Folder(spark, data_dir)
    return next(
        (fmt for fmt in FORMATS if (folder / f"{table_name}.{fmt}").exists()), None
    )


def _require_input_format(spark: SparkSession, data_dir: str, table_name: str) -> str:
    fmt = input_format(spark, data_dir, table_name)
    if fmt is None:
        raise FileNotFoundError(
            f"{data_dir} holds no {table_name} in any of {', '.join(FORMATS)}"
        )
    return fmt


def _scan_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    fmt = _require_input_format(spark, data_dir, table_name)
    return spark.read.load(
        f"{data_dir}/{table_name}.{fmt}", fmt, INPUTS[table_name], **FORMATS[fmt]
    )


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _scan_input(spark, data_dir, table_name).select(*INPUTS[table_name].names)


def read_people(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the student and teacher dimensions."""
    return read_input(spark, data_dir, "students"), read_input(
        spark, data_dir, "teachers"
    )


def read_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored swipes, including the ``event_date`` partition column if present."""
    return _scan_input(spark, data_dir, "badge_events")


def read_input_with_origin(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input with no unique key, adding an ``origin`` hash for salting duplicate rows.

    The hash is computed per row for Parquet, but only per file for other formats.
    """
    origin_cols = ["_metadata.file_path"]
    if input_format(spark, data_dir, table_name) == "parquet":
        origin_cols.append("_metadata.row_index")
    origin = F.xxhash64(*origin_cols).alias("origin")
    return _scan_input(spark, data_dir, table_name).select(
        *INPUTS[table_name].names, origin
    )


def read_swipe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``swipe_lines`` table, falling back to the raw text files in ``swipe_files``."""
    raw_dir = Folder(spark, data_dir) / SWIPE_FILES
    if input_format(spark, data_dir, "swipe_lines") is not None or not raw_dir.exists():
        return read_input(spark, data_dir, "swipe_lines")
    lines_df = spark.read.text(raw_dir.path).select(
        F.monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        F.col("value").alias("line"),
    )
    # The IDs depend on the input splits, so materialize them before they are used downstream.
    return Scratch(spark).save(lines_df)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table, reading at most ``files_per_batch`` new files per micro-batch.

    With no limit, a backlog is processed in one batch, so each stored date is rewritten only once.
    """
    fmt = _require_input_format(spark, data_dir, table_name)
    # File streams require a directory or a glob. The braces turn a single-file path into a glob.
    path_glob = f"{data_dir}/{{{table_name}.{fmt}}}"
    # Use recursive lookup instead of partition discovery so subdirectories can appear at any time.
    options = {**FORMATS[fmt], "recursiveFileLookup": "true"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return spark.readStream.load(path_glob, fmt, INPUTS[table_name], **options).select(
        *INPUTS[table_name].names
    )
