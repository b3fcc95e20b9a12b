"""Tests that the file count of a scratch table depends on the size of its source."""

from gatebook.llm.frames import ScratchDir
from tests.support import settings

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_coalesces_scratch_files_only_for_small_sources(spark):
    df = spark.range(5000).groupBy("id").count()
    num_cores = spark.sparkContext.defaultParallelism
    for source_rows, expected_files in ((10, num_cores), (10**12, 40)):
        with settings(spark, MANY_PARTITIONS_SETTINGS), ScratchDir(
            spark.range(source_rows)
        ) as scratch:
            saved = scratch.save(df.repartition("id"))
            assert (saved.count(), len(saved.inputFiles())) == (5000, expected_files)
