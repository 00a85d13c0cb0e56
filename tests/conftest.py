from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from ordermart.session import get_session
from ordermart.sources.scratch import Scratch
from ordermart.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.building import write_tables

pytest.register_assert_rewrite("tests.comparing")


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseTransparentHugePages -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks, as a cluster would.
    session = get_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Override a Spark session config value for the duration of the test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(setting) -> None:
    """Disable automatic broadcast joins to simulate large dimension tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a sample dataset with about 15,000 order lines."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01", "sf0.1"])
def each_size(request) -> str:
    return _sample_folder(request.param)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to a small dataset of edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sf0.001", "sf0.1", "awkward", "empty"])
def any_tables(request) -> str:
    if request.param.startswith("sf"):
        return _sample_folder(request.param)
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new directory; other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, target) -> Warehouse:
    return Warehouse(spark, target)


@pytest.fixture
def scratch(spark) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def database() -> str:
    """Return a database name that does not yet exist in the session catalog."""
    return f"mart_{uuid4().hex}"
