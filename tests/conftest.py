"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.helpers import write_tables

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
    # Shrinking a failure would run hundreds of Spark jobs.
    phases=[Phase.explicit, Phase.generate],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        # Query planning and code generation dominate the runtime on small inputs.
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to check that results do not depend on the time zone.
        .config("spark.sql.session.timeZone", "Pacific/Apia")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample retail dataset with 40,000 fact rows."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Path to the sample retail dataset with 400,000 fact rows, enough to test model accuracy."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_data_plans(spark):
    """Force large-data query plans: no automatic broadcast joins and many small partitions."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "512",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the data directories, using large-data plans for the edge-case data."""
    if request.param == "awkward":
        request.getfixturevalue("large_data_plans")
    return request.getfixturevalue(f"{request.param}_dir")
