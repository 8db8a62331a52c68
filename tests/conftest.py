"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import contextlib
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.schemas import TABLE_SCHEMAS
from notetriage.sources.warehouse import Warehouse
from tests import made_up

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xms1g -Xmn512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    test_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        # The tests are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone far from UTC and tiny Arrow batches to expose results that depend on either.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    # Start Spark outside the repository so that, as on a cluster, the workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("elsewhere")):
        session = (
            SparkSession.builder.master("local[2]")
            .config(map=SESSION_DEFAULTS | test_conf)
            .getOrCreate()
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(sample_root) -> str:
    return os.path.join(sample_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root) -> str:
    return os.path.join(sample_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    warehouse_dir = tmp_path_factory.mktemp("awkward tables")
    made_up.write_warehouse(warehouse_dir)
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def tables(spark, awkward_dir) -> Warehouse:
    return Warehouse(spark, awkward_dir)


@pytest.fixture(scope="session")
def scans(spark, tables) -> dict[str, DataFrame]:
    return {
        name: spark.read.schema(schema).parquet(tables.path(name))
        for name, schema in TABLE_SCHEMAS.items()
    }


@pytest.fixture(scope="session")
def classifier(tables):
    return tables.classifier()


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[list, str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: made_up.make_df(spark, rows, schema)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
