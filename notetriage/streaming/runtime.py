"""File stream sources and a runner for checkpointed, restartable streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from notetriage.errors import MissingInputError
from notetriage.sources.deliveries import read_lines
from notetriage.sources.files import Folder
from notetriage.sources.scratch import scratch_scope

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its ``foreachBatch`` handler, and a reader for its output table.

    ``folder`` holds the output table and the checkpoint. Restarting a job on the same folder resumes
    from the checkpoint, so after a failure the last micro-batch is replayed.
    """

    stream: DataFrame
    store_load: Callable[[DataFrame, int], None]
    folder: str
    result: Callable[[], DataFrame]
    max_state_partitions: int | None = None

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or with ``availableNow`` if omitted."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._store_and_tidy)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        if self.max_state_partitions is None:
            return writer.start()
        # A query keeps the config it starts with, and commits every state partition on every micro-batch.
        conf = self.stream.sparkSession.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            min(int(original_partitions), self.max_state_partitions),
        )
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def catch_up(self) -> DataFrame:
        """Process all available input and return the resulting output table."""
        self.start().awaitTermination()
        return self.result()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store_load(batch_df, batch_id)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path``, which may be a directory or a single file."""
    reader = _create_stream_reader(spark, path, max_files_per_trigger).schema(schema)
    # The file source requires a plain path to be a directory, but accepts a single file matched by a glob.
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(
        f"{parent}/{{{name}}}" if Folder(spark, path).is_file() else path
    )


def read_csv_line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the lines of the CSV files in a directory. A file is never split across micro-batches."""
    return read_lines(
        _create_stream_reader(spark, path, max_files_per_trigger).option(
            "pathGlobFilter", "*.csv"
        ),
        path,
    )


def _create_stream_reader(
    spark: SparkSession, path: str, max_files_per_trigger: int | None
) -> DataStreamReader:
    if not Folder(spark, path).exists():
        raise MissingInputError(f"There is nothing to watch at {path}")
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )
