"""Daily CSV batches that the jobs write and pass between pipeline stages."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from notetriage.errors import MissingInputError
from notetriage.functions import dates
from notetriage.session import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    repartition_to_cores,
)
from notetriage.sources.files import SUCCESS_MARKER, Folder
from notetriage.sources.schemas import BATCH_SCHEMAS, NOTE_COLUMNS

# CSV options that round-trip any note text losslessly.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An explicit separator stops the parser from normalizing line endings inside quoted text.
    "lineSep": "\n",
}
# Null is written as an empty field, and an empty string as "".
CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# By default "" is also read as null. A random nullValue sentinel keeps empty strings distinct from nulls.
CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": uuid.uuid4().hex,
}

# Marks a batch whose upstream input was overwritten after the batch was written.
_STALE_MARKER = "_STALE"


class BatchSource(Protocol):
    """Input source for the cleaning and classification jobs."""

    def newest(self, stage: str) -> date | None:
        """Return the date of the stage's latest complete batch, or None if there is none."""

    def records(self, stage: str, day: date) -> DataFrame:
        """Return a batch's records as ``well_formed`` plus the five note columns."""


class BatchStore:
    """Stores one CSV batch per stage and day, under ``stage=<stage>/batch_date=<day>``.

    A batch is visible only once its success marker exists. An overwrite removes the marker first
    and writes it last, so a failed run never exposes a partial batch. It also invalidates the
    downstream stages' batches for that day until they are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def path(self, stage: str, day: date) -> str:
        return self.folder / _batch_path(stage, day)

    def completed_at(self, stage: str, day: date) -> int | None:
        """Return the batch's completion time, or None if it is missing, incomplete or stale."""
        if self.folder.exists(_marker_path(stage, day, _STALE_MARKER)):
            return None
        return self.folder.modified_at(_marker_path(stage, day))

    def days(self, stage: str) -> list[date]:
        """Return the dates of the stage's complete batches in ascending order."""
        pattern = f"stage={stage}/batch_date=*"
        names = {*self.folder.holding(SUCCESS_MARKER, pattern)} - {
            *self.folder.holding(_STALE_MARKER, pattern)
        }
        return sorted(
            filter(
                None, (dates.parse_iso_date(name.partition("=")[2]) for name in names)
            )
        )

    def newest(self, stage: str) -> date | None:
        return max(self.days(stage), default=None)

    def read(self, stage: str, day: date) -> DataFrame:
        if self.completed_at(stage, day) is None:
            raise MissingInputError(
                f"There is no complete batch at {self.path(stage, day)}"
            )
        return self.spark.read.options(**CSV_READ_OPTIONS).csv(
            self.path(stage, day), BATCH_SCHEMAS[stage]
        )

    def records(self, stage: str, day: date) -> DataFrame:
        return repartition_to_cores(self.read(stage, day)).select(
            F.lit(True).alias("well_formed"), *NOTE_COLUMNS
        )

    def read_all(self, stage: str) -> DataFrame:
        """Read all of the stage's complete batches, with ``batch_date`` as the first column."""
        schema = StructType(
            [StructField("batch_date", DateType()), *BATCH_SCHEMAS[stage]]
        )
        days = self.days(stage)
        if not days:
            return self.spark.createDataFrame([], schema).limit(0)
        is_complete = (
            F.col("batch_date").cast("string").isin([day.isoformat() for day in days])
        )
        df = self.spark.read.options(**CSV_READ_OPTIONS).csv(
            self.folder / f"stage={stage}", schema
        )
        return df.filter(is_complete).select(*schema.fieldNames())

    def write(self, stage: str, day: date, df: DataFrame) -> int:
        """Overwrite one batch and return its row count. Empty input produces a header-only file."""
        observation = Observation()
        batch_df = df.select(*BATCH_SCHEMAS[stage].fieldNames()).observe(
            observation, F.count("*").alias("rows")
        )
        self.withdraw_later_stages(stage, day)
        batch_df.write.options(**CSV_WRITE_OPTIONS).csv(
            self.path(stage, day), mode="overwrite"
        )
        return observation.get["rows"]

    def write_days(
        self,
        stage: str,
        df: DataFrame,
        covers: Callable[[date], bool] = lambda day: False,
    ) -> list[date]:
        """Overwrite the batch for each ``batch_date`` in ``df`` in a single job and return those dates.

        An existing batch is truncated if its date satisfies ``covers`` but has no rows in ``df``.
        """
        existing_days = [day for day in self.days(stage) if covers(day)]
        observation = Observation()
        # Rebalance so that small partitions get a single file and skewed ones are split across tasks.
        rebalanced_df = (
            df.select("batch_date", *BATCH_SCHEMAS[stage].fieldNames())
            .filter(F.col("batch_date").isNotNull())
            .hint("rebalance", "batch_date")
            .observe(observation, F.collect_set("batch_date").alias("days"))
        )
        writer = rebalanced_df.write.options(
            **CSV_WRITE_OPTIONS, partitionOverwriteMode="dynamic"
        )
        writer.partitionBy("batch_date").csv(
            self.folder / f"stage={stage}", mode="overwrite"
        )
        written_days = sorted(observation.get["days"])
        day_chunks = (
            written_days[offset::MAX_CONCURRENT_JOBS]
            for offset in range(MAX_CONCURRENT_JOBS)
        )
        run_concurrently(
            self.spark,
            (partial(self._mark_complete, stage, days) for days in day_chunks),
        )
        for day in set(existing_days).difference(written_days):
            self.write(stage, day, df.limit(0))
        return written_days

    def withdraw_later_stages(self, stage: str, day: date) -> None:
        """Mark the day's downstream batches as stale, leaving their data files in place."""
        stages = list(BATCH_SCHEMAS)
        for downstream_stage in stages[stages.index(stage) + 1 :]:
            if self.completed_at(downstream_stage, day) is not None:
                self.folder.touch(_marker_path(downstream_stage, day, _STALE_MARKER))

    def _mark_complete(self, stage: str, days: list[date]) -> None:
        for day in days:
            self.withdraw_later_stages(stage, day)
            self.folder.touch(_marker_path(stage, day))


def _batch_path(stage: str, day: date) -> str:
    return f"stage={stage}/batch_date={day.isoformat()}"


def _marker_path(stage: str, day: date, marker: str = SUCCESS_MARKER) -> str:
    return f"{_batch_path(stage, day)}/{marker}"
