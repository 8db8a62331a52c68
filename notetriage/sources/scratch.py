"""Intermediate tables materialized in the shared checkpoint directory, so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from notetriage.errors import ConfigurationError
from notetriage.sources.files import TemporaryFolder

_checkpoint_dir_lock = threading.Lock()
_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    spark_context = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark_context.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir
        if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="notetriage-"))
        return spark_context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty folder under the checkpoint directory that lasts until the application exits."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark), purpose)


class ScratchTable:
    """A DataFrame materialized to Parquet, with the ``totals`` metrics observed during the write.

    ``rows`` reads the result back. Besides truncating the lineage, materializing gives downstream joins
    an actual size instead of an estimate, and enables column pruning for each reader.
    """

    def __init__(
        self,
        source_df: DataFrame,
        read_schema: StructType | None = None,
        **totals: Column,
    ):
        spark = source_df.sparkSession
        self.folder = create_scratch_folder(spark, "table")
        if scope := _current_scope.get():
            scope.tables.append(self)
        observation = Observation()
        if totals:
            source_df = source_df.observe(
                observation, *(metric.alias(name) for name, metric in totals.items())
            )
        source_df.write.mode("append").parquet(self.folder.path)
        self.totals = observation.get if totals else {}
        self.rows = spark.read.schema(read_schema or source_df.schema).parquet(
            self.folder.path
        )

    def drop(self) -> None:
        self.folder.remove()


class ScratchScope:
    """Tracks the scratch tables created inside a ``scratch_scope`` block."""

    def __init__(self, parent: ScratchScope | None):
        self._outer = parent
        self.tables: list[ScratchTable] = []

    def keep(self, table: ScratchTable) -> ScratchTable:
        """Exclude a table from this scope's cleanup and transfer it to the parent scope, if any."""
        self.tables.remove(table)
        if self._outer:
            self._outer.tables.append(table)
        return table


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Drop the scratch tables created inside the block on exit. Results must be written before then."""
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for table in scope.tables:
            table.drop()
