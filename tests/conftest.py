import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from epitide import files
from epitide.sources import RawSources, Warehouse
from tests import datasets

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "3g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC that observes DST to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest shared dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return datasets.write_edge_case_sources(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return datasets.write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources(spark, awkward_dir) -> RawSources:
    return RawSources(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def new_scratch(spark):
    """Return a function listing scratch directories created during the test that still exist."""

    def list_scratch_dirs() -> set[str]:
        return set(files.list_dir(spark, files.get_scratch_root(spark)))

    initial_dirs = list_scratch_dirs()
    return lambda: list_scratch_dirs() - initial_dirs
