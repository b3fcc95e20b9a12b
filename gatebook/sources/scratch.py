"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gatebook.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet v2 delta-encodes IDs and timestamps, which greatly reduces their size.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp dir."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


class Scratch(Folder):
    """A unique temporary directory under the shared checkpoint directory.

    It is deleted on leaving a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{get_checkpoint_root(spark)}/gatebook-{uuid.uuid4().hex}"
        )
        self.create()
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)

    def save(self, df: DataFrame, compact: bool = False) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back, truncating its lineage."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.options(**(COMPACT_PARQUET if compact else {})).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
