"""Shared corpus fixtures for the operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.llm import made_up
from tests.made_up import make_arrow_table


@pytest.fixture(scope="session")
def rows():
    return made_up.make_document_rows()


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward corpus")
    for part in range(2):
        pq.write_table(
            make_arrow_table(rows[part::2], StructType.fromDDL(made_up.SCHEMA)),
            directory / f"{part}.parquet",
        )
    return spark.read.parquet(str(directory))


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame([], made_up.SCHEMA)


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """Return a function that writes column dicts as Parquet tables to a new directory and returns its path."""

    def write_tables(**tables):
        directory = tmp_path_factory.mktemp("corpus")
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), directory / f"{name}.parquet")
        return str(directory)

    return write_tables
