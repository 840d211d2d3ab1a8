import os
from pathlib import Path

import pytest

from ferrylane.session import build_session
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.warehouse import Warehouse
from tests.awkward_tables import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the optimizing compiler and large memory pages.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=400m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
    }
    # Retry failed tasks to match cluster behavior.
    session = build_session("local[*,2]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and row tuples."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)
