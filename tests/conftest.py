import os
from pathlib import Path

import pytest

from assayhouse import Warehouse, build_session
from assayhouse.plans.privacy.queries import SECRET_ENV_VAR
from tests.awkward import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which do not benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST to expose timestamp arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def token_secret():
    with pytest.MonkeyPatch.context() as patch:
        # Dummy secret used only in tests.
        patch.setenv(SECRET_ENV_VAR, "secret-of-the-tests")
        yield


@pytest.fixture(scope="session")
def sample_inputs():
    """Return the directory of realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_inputs(spark, tmp_path_factory):
    """Return a directory of small edge-case input tables with nulls, ties, duplicates and boundary values."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_inputs(spark, tmp_path_factory):
    """Return a directory in which every input table is empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_inputs", "awkward_inputs"])
def inputs(request):
    """Parametrize a test over the non-empty input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
