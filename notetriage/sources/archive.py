"""Live notes partitioned by creation date, so that a daily run reads a single partition.

Spark cannot infer that a partition column is derived from ``doc_date``, so filtering on that timestamp scans
every file. This module adds the equivalent predicate on the partition columns. Spark still lists every file
in a directory before pruning, so ``PartitionedArchive`` reads the required partition paths directly.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notetriage.errors import ConfigurationError, MissingInputError
from notetriage.functions import dates
from notetriage.sources.files import Folder

CREATED_DAY = "created_day"

# Metadata file holding the archive's schema and creation timestamp column. It is written last.
_LAYOUT = "_LAYOUT"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Matches a year, year-month or year-month-day. Finer units, such as an hour, may follow the day.
_PERIOD_PATTERN = r"\A([0-9]{4})(?:[-_]?(0[1-9]|1[0-2])(?:[-_]?([0-3][0-9]).*)?)?\z"


def partition_by_day(
    notes: DataFrame, path: str, created_col: str = "doc_date"
) -> None:
    """Write notes to a new directory partitioned by ``created_day``, a layout the extract job recognizes."""
    folder = Folder(notes.sparkSession, path)
    _build_partitioned_writer(notes, created_col).parquet(path)
    if not folder.matching(f"{CREATED_DAY}=*"):
        # Empty input writes no partitions, but readers need one file to infer the schema.
        notes.withColumn(CREATED_DAY, _to_date(created_col)).limit(0).write.parquet(
            path, "append"
        )
    schema_json = notes.drop(CREATED_DAY).schema.toNullable().jsonValue()
    folder.write_text(
        _LAYOUT, json.dumps({"created": created_col, "columns": schema_json})
    )


class PartitionedArchive:
    """A directory written by ``partition_by_day``. Reads and appends access only the relevant partitions."""

    def __init__(self, spark: SparkSession, path: str):
        if not self.is_at(spark, path):
            raise MissingInputError(
                f"There is no archive at {path}; make one with the command partition"
            )
        self._folder = Folder(spark, path)
        layout = json.loads(self._folder.read_text(_LAYOUT))
        self.created = layout["created"]
        self._schema = StructType.fromJson(layout["columns"])

    @staticmethod
    def is_at(spark: SparkSession, location: str) -> bool:
        return (
            "/" in location
            and not (folder := Folder(spark, location)).is_file()
            and folder.exists(_LAYOUT)
        )

    def created_on(self, day: date) -> DataFrame:
        return self._read([day.isoformat()])

    def add(self, load_df: DataFrame) -> None:
        """Append notes, including late arrivals, to their date partitions without rewriting existing data.

        Only the multiset difference between the load and the archive is written, so retrying after a
        crash is idempotent and duplicates within a load are preserved. Filtering on ``loaded_at`` lets
        the comparison skip files from other loads. Concurrent writers are not supported.
        """
        if missing := {"loaded_at", *self._schema.names} - {
            *load_df.columns
        }.intersection(self._schema.names):
            raise ConfigurationError(
                f"The archive and the load must both have the columns {sorted(missing)}"
            )
        load_df = load_df.to(self._schema)
        loaded_at = F.col("loaded_at")
        # Safe to collect: the number of distinct dates stays small regardless of the load size.
        day = F.coalesce(_to_date(self.created).cast("string"), F.lit(_NULL_PARTITION))
        days, *bounds = load_df.agg(
            F.collect_set(day), *(fn(loaded_at).cast("string") for fn in (F.min, F.max))
        ).first()
        in_load_range = loaded_at.between(
            *(F.lit(bound).cast(self._schema["loaded_at"].dataType) for bound in bounds)
        )
        existing_df = self._read(days).filter(in_load_range | loaded_at.isNull())
        new_df = load_df if existing_df.isEmpty() else load_df.exceptAll(existing_df)
        _build_partitioned_writer(new_df, self.created).parquet(
            self._folder.path, "append"
        )

    def _read(self, days: Iterable[str]) -> DataFrame:
        partitions = filter(
            self._folder.exists, (f"{CREATED_DAY}={day}" for day in days)
        )
        return self._folder.spark.read.schema(self._schema).parquet(
            *(self._folder / name for name in partitions)
        )


def _to_date(col_name: str) -> Column:
    return F.col(col_name).cast("timestamp_ntz").cast("date")


def _build_partitioned_writer(notes: DataFrame, created_col: str) -> DataFrameWriter:
    # Rebalance so that small partitions get a single file and skewed ones are split across tasks.
    return (
        notes.withColumn(CREATED_DAY, _to_date(created_col))
        .hint("rebalance", CREATED_DAY)
        .write.partitionBy(CREATED_DAY)
    )


def prune_partitions(
    df: DataFrame, start_date: date, end_date: date, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Filter out partitions that cannot contain notes for the runs from ``start_date`` to ``end_date``.

    ``partition_cols`` lists the columns that together encode a note's creation period: a date, values
    such as ``20240130`` or ``2024-01``, or separate year, month and day columns. It defaults to
    ``created_day``; if that column is absent, ``df`` is returned unchanged. Partitions whose values
    cannot be parsed as a period are kept, so an unexpected directory name never causes notes to be missed.
    """
    dtypes = dict(df.dtypes)
    columns = partition_cols or [name for name in dtypes if name == CREATED_DAY]
    if missing := set(columns).difference(dtypes):
        raise ConfigurationError(
            f"The source lacks the partition columns {sorted(missing)}"
        )
    if not columns:
        return df
    date_bounds = [
        F.date_sub(dates.day(run_date), 1) for run_date in (start_date, end_date)
    ]
    if [dtypes[name] for name in columns] == ["date"]:
        # A simple range predicate can be pushed down to the metastore, which prunes before any file listing.
        return df.filter(df[columns[0]].between(*date_bounds))
    return df.filter(
        _overlaps_date_range(
            [df[name].cast("string") for name in columns], *date_bounds
        )
    )


def _overlaps_date_range(
    values: list[Column], start_date: Column, end_date: Column
) -> Column:
    raw_period = F.concat_ws(
        "-",
        *(
            F.lpad(value, F.greatest(F.length(value), F.lit(2)), "0")
            for value in values
        ),
    )
    period = F.regexp_replace(raw_period, _PERIOD_PATTERN, "$1$2$3")
    bounds = (
        F.left(F.replace(day.cast("string"), F.lit("-")), F.length(period))
        for day in (start_date, end_date)
    )
    return values[0].isNotNull() & (
        period.between(*bounds) | ~raw_period.rlike(_PERIOD_PATTERN)
    )
