"""Helpers for deliveries (named batches of incoming rows) and for quarantining rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatebook.sources.folders import validate_folder_name
from gatebook.sources.schemas import TEXT, schema
from gatebook.sources.table import Table, TableSpec


def delivery_table_spec(name: str, base_schema: StructType) -> TableSpec:
    """Return the spec for a table partitioned by delivery."""
    return TableSpec(name, schema(base_schema, delivery=TEXT), partition="delivery")


def quarantine_table_spec(name: str, base_schema: StructType) -> TableSpec:
    """Return the spec for a table of rejected rows, with a ``reason`` column."""
    return delivery_table_spec(f"quarantined_{name}", schema(base_schema, reason=TEXT))


def resolve_delivery_name(df: DataFrame, name: str | None = None) -> str:
    """Return ``name`` if provided, or derive one from an order-independent checksum of the rows.

    A resent delivery therefore gets the same name and is recognised as a duplicate.
    """
    if name is not None:
        return validate_folder_name(name)
    # xxhash64 skips nulls, so include null flags to detect a value moving to another column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    count, checksum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))
    ).first()
    return f"{count}-rows-{int(checksum or 0) % 2**64:016x}"


def quarantine(table: Table, refused: DataFrame, delivery: str) -> None:
    """Write a delivery's rejected rows, overwriting those from any previous attempt."""
    # Rebalance to avoid small files, since each task rejects only a few rows.
    table.replace_partition(refused.hint("rebalance"), delivery)
