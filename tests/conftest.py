import uuid

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import collect_rows, write_inputs
from tickweave.catalog import QUERIES
from tickweave.operators import blocks
from tickweave.session import build_session, session_settings
from tickweave.sources.topics import Topics
from tickweave.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving and a half-hour offset exposes any result that is not computed in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        # JIT optimisation, checksum files and debugging features would take longer than the tests themselves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Let the many short-lived streaming queries share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    with build_session("tickweave-tests", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def inputs(spark, tmp_path):
    """Return a function that writes the given tables to a new input directory and returns its path."""
    return lambda **tables: write_inputs(tmp_path / uuid.uuid4().hex, **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def topics(tmp_path):
    return Topics.in_folder(str(tmp_path / "topics"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def limit_blocks(monkeypatch):
    """Return a function that sets the block size to the given number of rows."""
    return lambda rows: monkeypatch.setattr(blocks, "BLOCK_ROWS", rows)


@pytest.fixture
def run(spark, inputs):
    """Return a function that runs a named query on the given tables and collects the result."""
    return lambda name, settings=None, **tables: collect_rows(
        QUERIES[name](spark, inputs(**tables), **settings or {})
    )
