"""CSV batches delivered by an upstream system, as files in a directory or records in a table.

Spark's built-in CSV reader is unsuitable here. In multiline mode it reads each file in a single task,
and an unclosed quote makes it merge other patients' notes into the malformed record. This module
instead reads files as splittable lines of text and validates each record independently.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from notetriage.errors import MissingInputError
from notetriage.functions import dates, records
from notetriage.functions.arrays import expand_struct_once
from notetriage.operators.ordering import with_preceding_aggregates
from notetriage.session import repartition_to_cores
from notetriage.sources.files import Folder
from notetriage.sources.scratch import ScratchTable


class DropFolder:
    """A landing directory with one CSV file per stage and day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def files(self, stage: str) -> dict[date, str]:
        """Return the stage's file paths keyed by the date in the file name, ignoring non-matching names."""
        matches = filter(
            None,
            map(re.compile(records.FILE_NAMES[stage]).fullmatch, self.folder.names()),
        )
        dated_files = (
            (dates.parse_iso_date(match[1].replace("_", "-")), match[0])
            for match in matches
        )
        return {day: self.folder / name for day, name in dated_files if day}

    def newest(self, stage: str) -> date | None:
        return max(self.files(stage), default=None)

    def records(self, stage: str, day: date) -> DataFrame:
        path = self.files(stage).get(day)
        if path is None:
            raise MissingInputError(
                f"{self.folder.path} holds no {stage} file for {day}"
            )
        return parse_records(
            assemble_csv_records(read_lines(self.spark.read, path)).select("csv_record")
        )


class RecordTable:
    """A landing table of CSV files, with one ``(file_name, csv_record)`` row per record."""

    def __init__(self, table: DataFrame):
        self.table = table

    def newest(self, stage: str) -> date | None:
        return self.table.agg(
            F.max(records.file_date(F.col("file_name"), stage))
        ).first()[0]

    def records(self, stage: str, day: date) -> DataFrame:
        batch_df = self.table.filter(
            F.col("file_name") == records.file_name(stage, day)
        )
        return parse_records(repartition_to_cores(batch_df).select("csv_record"))


def parse_records(table: DataFrame) -> DataFrame:
    """Parse ``csv_record``, replacing it with ``well_formed`` and the five note columns."""
    passthrough_cols = [name for name in table.columns if name != "csv_record"]
    return table.select(
        *passthrough_cols, expand_struct_once(records.parse_record(F.col("csv_record")))
    )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files as ``(file_name, block, line)`` rows, preserving carriage returns."""
    lines = reader.option("lineSep", "\n").text(path)
    return lines.select(
        "_metadata.file_name", "_metadata.file_block_start", "value"
    ).toDF("file_name", "block", "line")


def assemble_csv_records(lines: DataFrame) -> DataFrame:
    """Assemble unshuffled lines into ``(file_name, csv_record)`` rows, dropping headers and blank lines.

    Lines form a multiline record if the first opens a quoted field and the next line with an
    unpaired quote closes it. Every other line is treated as a separate record.
    """
    line = F.col("line")
    position = F.struct("block", "number")
    quote_state = F.struct(
        records.opens_text(line).alias("opens"), position.alias("place")
    )
    annotated_df = with_preceding_aggregates(
        ScratchTable(lines.withColumn("number", F.monotonically_increasing_id())).rows,
        order=["block", "number"],
        by=["file_name"],
        totals={},
        latest={"last_quote": F.when(records.has_unpaired_quote(line), quote_state)},
    )
    in_quotes = F.col("last_quote.opens")
    opened_at = F.col("last_quote.place")
    closes_quote = records.closes_text(line) & ~records.opens_text(line)
    closed_starts_df = annotated_df.filter(in_quotes & closes_quote).select(
        "file_name", opened_at.alias("start")
    )
    is_continuation = in_quotes & (closes_quote | ~records.has_unpaired_quote(line))
    sorted_lines = F.sort_array(F.collect_list(F.struct(position, line)))["line"]
    return (
        annotated_df.withColumn(
            "start", F.when(is_continuation, opened_at).otherwise(position)
        )
        .join(
            closed_starts_df.withColumn("closed", F.lit(True)),
            ["file_name", "start"],
            "left",
        )
        .groupBy(
            "file_name", F.when(F.col("closed"), F.col("start")).otherwise(position)
        )
        .agg(
            F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "").alias(
                "csv_record"
            )
        )
        .filter(~records.is_header_or_blank(F.col("csv_record")))
        .select("file_name", "csv_record")
    )
