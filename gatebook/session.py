"""Helpers for creating a SparkSession and running actions concurrently.

Results do not depend on the session's configuration, including its time zone and ANSI mode. These
settings only improve performance and reduce console output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return Spark settings for local mode, where files are small, on local disk and fast to list."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=768m -Xms2g"
        ),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Avoid writing a .crc sidecar for each data file. Parquet pages have their own checksums.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session: local if ``local_cores`` is set, else on the ``spark-submit`` master."""
    local_config = local_settings(local_cores) if local_cores else {}
    config = {**COMMON_SETTINGS, **local_config, **(settings or {})}
    return SparkSession.builder.appName("gatebook").config(map=config).getOrCreate()


def run_together(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Wait for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
