import os
from pathlib import Path

import pytest

from tallyard import build_session
from tallyard.operators import skew
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Test queries are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing off, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture
def small_tasks(monkeypatch):
    """Return a function that lowers TASK_INPUT_BYTES so a given DataFrame needs twelve tasks."""
    return lambda df: monkeypatch.setattr(
        skew, "TASK_INPUT_BYTES", skew.input_bytes(df) // 12 + 1
    )


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a generated database with about 48,000 order lines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_of(tmp_path_factory):
    """Return a function that writes the given tables to a source directory, with the rest empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
