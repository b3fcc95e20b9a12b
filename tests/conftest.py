"""Shared fixtures for the Spark session, test data and failure injection between writes."""

import itertools
import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter

from gatebook.operators.skew import ROWS_PER_SPLIT_POINT_SETTING
from gatebook.session import build_session
from gatebook.sources.scratch import CHECKPOINT_SETTING
from tests import samples
from tests.support import write_inputs

SETTINGS = {
    "spark.log.level": "OFF",
    # This time zone has a DST gap in March 2026, which must not shift any swipe timestamp.
    "spark.sql.session.timeZone": "America/New_York",
    # Treat even a badge with a few rows as a hot key, so skew handling is always exercised.
    ROWS_PER_SPLIT_POINT_SETTING: "8",
}
INJECTED_FAILURE_MESSAGE = "stopped by the test"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(8, SETTINGS)
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    # PySpark's setup on the first foreachBatch call is not thread-safe, so trigger it up front.
    session.readStream.format("rate").load().writeStream.foreachBatch(print)
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def dates_read(monkeypatch):
    """Run a job and return the date partitions (MM-DD) it read for a given partition column."""

    def run(job, column="event_date"):
        files = []

        def spy_on(method):
            def read(*args, **kwargs):
                df = method(*args, **kwargs)
                files.extend(df.inputFiles())
                return df

            return read

        with monkeypatch.context() as patch:
            for name in ("parquet", "load"):
                patch.setattr(
                    DataFrameReader, name, spy_on(getattr(DataFrameReader, name))
                )
            job()
        return set(re.findall(rf"/{column}=\d+-(\d\d-\d\d)/", " ".join(files)))

    return run


@pytest.fixture
def writes(monkeypatch):
    """Record the path and DataFrame of every subsequent Parquet write."""
    original_write = DataFrameWriter.parquet
    calls = []

    def record_write(writer, path, *args, **kwargs):
        calls.append((path, writer._df))
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return calls


@pytest.fixture
def with_stops(monkeypatch):
    """Retry a job until it succeeds, failing the nth attempt after its nth write to a folder.

    Returns the job's result and the number of injected failures.
    """
    writes_left = {}
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        for folder in [
            folder for folder in list(writes_left) if path.startswith(f"{folder}/")
        ]:
            writes_left[folder] -= 1
            if writes_left[folder] <= 0:
                raise InterruptedError(INJECTED_FAILURE_MESSAGE)

    def run(job, folder):
        for num_failures in itertools.count():
            writes_left[folder] = num_failures + 1
            try:
                return job(), num_failures
            except (InterruptedError, StreamingQueryException) as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
            finally:
                del writes_left[folder]

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)
    return run
