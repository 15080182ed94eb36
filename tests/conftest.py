import os
import threading

import pytest
from pyspark.sql import DataFrameWriter

from playledger.session import build_session
from playledger.sources.table import Table
from playledger.sources.versions import Versions
from tests.awkward import write_edge_case_tables
from tests.support import Stopped, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST and a half-hour offset to catch results that depend on it.
    session = build_session(
        "playledger-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward", "empty"])
def odd_tables(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_tables(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a failure: ``stop_at(location)`` fails a commit there after its data is written."""
    countdowns = {}
    original_publish = Versions.publish
    lock = threading.Lock()

    def publish_or_fail(version_log, *args):
        with lock:
            remaining = countdowns[version_log.location] = (
                countdowns.get(version_log.location, 0) - 1
            )
        if remaining == 0:
            raise Stopped
        original_publish(version_log, *args)

    monkeypatch.setattr(Versions, "publish", publish_or_fail)
    return lambda location, commit_number=1: countdowns.update(
        {location: commit_number}
    )


@pytest.fixture
def opened(monkeypatch):
    """Record the path of every table part that is passed to Spark for scanning."""
    paths, original_scan = [], Table._scan

    def recording_scan(table, parts):
        paths.extend(map(table.versions.path_of, parts))
        return original_scan(table, parts)

    monkeypatch.setattr(Table, "_scan", recording_scan)
    return paths


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Record the formatted query plan of every DataFrame that is written or checkpointed."""
    plans = []

    def patch_method(cls, method_name):
        original_write = getattr(cls, method_name)

        def recording_write(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            explain = spark._jvm.PythonSQLUtils.explainString
            plans.append(explain(df._jdf.queryExecution(), "formatted"))
            return original_write(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, recording_write)

    patch_method(DataFrameWriter, "parquet")
    patch_method(DataFrameWriter, "text")
    patch_method(type(spark.range(0)), "checkpoint")
    return plans
