"""Jobs on untrusted input: hand-edited files, files of unknown schema, and corrupt notes.

By default a bad record does not fail a job. Each job processes the remaining records and reports those it rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.functions.arrays import with_pushdown_barrier
from notetriage.functions.records import split_fields
from notetriage.operators.cleaning import STATUSES, Cleaner
from notetriage.operators.column_types import (
    common_types,
    converted,
    infer_types,
    odd_values,
    with_usual_types,
)
from notetriage.plans.reporting import log, report_table
from notetriage.session import run_concurrently
from notetriage.sources.batches import BatchStore
from notetriage.sources.csv_files import is_sound, read_csv
from notetriage.sources.examples import example_columns
from notetriage.sources.files import Folder
from notetriage.sources.scratch import ScratchTable, scratch_scope

_METADATA_COLUMNS = ("file", "line_number", "n_fields", "status")


def import_edited(
    spark: SparkSession,
    source: str,
    valid_path: str,
    rejected_path: str,
    strict: bool = False,
) -> DataFrame:
    """Import hand-edited labelled CSV files into two new folders: a training table and the rejected records.

    A record with too few fields is accepted, with its trailing fields null. One with too many fields or an
    unclosed quote is rejected, keeping its ``raw`` content and first field. With ``strict`` it fails the
    job instead, before anything is written. Every record has ``file``, ``line_number``, ``n_fields``
    and ``status`` columns, and labels are left unparsed. Returns the records from both folders.
    """
    with scratch_scope():
        files = read_csv(spark, source)
        if strict:
            files.require_sound()
        columns = example_columns(files, reserved=[*_METADATA_COLUMNS, "raw"])
        records = files.records.withColumn("n_fields", F.size("fields"))
        valid_df = records.filter(is_sound()).select(*_METADATA_COLUMNS, *columns)
        rejected_df = records.filter(~is_sound()).select(
            *_METADATA_COLUMNS, columns[0], "raw"
        )
        status_counts, *_ = run_concurrently(
            spark,
            [
                lambda: report_table(
                    "Records by status", records.groupBy("status").count()
                ),
                lambda: valid_df.write.parquet(valid_path),
                lambda: rejected_df.write.parquet(rejected_path),
            ],
        )
    if n_rejected := sum(
        n for status, n in status_counts if status in ("long", "unclosed")
    ):
        log.warning("Records set aside in %s: %d", rejected_path, n_rejected)
    return spark.read.schema(
        valid_df.unionByName(rejected_df, allowMissingColumns=True).schema
    ).parquet(valid_path, rejected_path)


def import_typed(
    spark: SparkSession, source: str, output: str, widen: bool = False
) -> DataFrame:
    """Infer the schema of CSV files that share a header, write them as a typed table in a new folder, and return it.

    ``table`` has each record's ``file`` and ``line_number``, with every column cast to the type that matches over
    half of its values. A value that does not match becomes null, and its raw text is kept in ``odd_values``.
    With ``widen``, each column gets a type that matches all its values instead. Missing trailing fields are null,
    and malformed records go to ``set_aside``. Empty or duplicate column names are suffixed with their position.
    """
    if Folder(spark, output).exists():
        raise ConfigurationError(f"{output} already exists")
    with scratch_scope():
        files = read_csv(spark, source)
        lineage_columns = ["file", "line_number"]
        names = _deduplicate_column_names(files.common_header(), lineage_columns)
        valid_df = files.records.filter(is_sound()).select(*lineage_columns, "fields")
        types = common_types(valid_df, len(names), widen)
        typed_columns = (
            converted(F.get("fields", i), type_name)
            for i, type_name in enumerate(types)
        )
        outputs = {
            "table": valid_df.select(*lineage_columns, *typed_columns).toDF(
                *lineage_columns, *names
            ),
            "odd_values": odd_values(valid_df.withColumn("types", F.lit(types)), names),
            "set_aside": files.records.filter(~is_sound()).select(
                *lineage_columns, "status", "raw"
            ),
        }
        run_concurrently(
            spark,
            (
                partial(df.write.parquet, f"{output}/{name}")
                for name, df in outputs.items()
            ),
        )
    typed_df, anomalies_df, rejected_df = (
        spark.read.schema(df.schema).parquet(f"{output}/{name}")
        for name, df in outputs.items()
    )
    log.info("Column types: %s", ", ".join(map(" ".join, zip(names, types))))
    if any(
        error_counts := run_concurrently(spark, [anomalies_df.count, rejected_df.count])
    ):
        log.warning(
            "Left out of the table in %s: %d odd values and %d records",
            output,
            *error_counts,
        )
    return typed_df


def _deduplicate_column_names(
    header: Sequence[str | None], reserved: Sequence[str]
) -> list[str]:
    names, used_names = [], set(reserved)
    for position, name in enumerate(header, 1):
        while not name or name.lower() in used_names:
            name = f"{name or 'column'}_{position}"
        names.append(name)
        used_names.add(name.lower())
    return names


@dataclass(frozen=True)
class FileProfile:
    """The result of ``infer_types`` in ``columns``, and the records excluded from inference in ``ignored``."""

    columns: DataFrame
    ignored: DataFrame


def profile_files(
    spark: SparkSession, location: str, combined_name: str | None = None
) -> FileProfile:
    """Infer the schema of each CSV file separately or, given ``combined_name``, of all files under that name."""
    files = read_csv(spark, location)
    headers = files.headers
    records = files.records.filter(F.col("status") == "ok")
    if combined_name:
        headers = (
            spark.range(1)
            .select(F.lit(combined_name), F.lit(files.common_header()))
            .toDF("file", "header")
        )
        records = records.withColumn("file", F.lit(combined_name))
    ignored = files.records.filter(F.col("status") != "ok").select(
        "file", "line_number", "status", "raw"
    )
    return _build_profile(records, headers, ignored)


def profile_records(raw_records: DataFrame, header: Sequence[str]) -> FileProfile:
    """Infer the schema of each file ingested as ``(file_name, csv_record)`` rows. Quoting must be strictly valid."""
    file_records = raw_records.withColumnRenamed("file_name", "file")
    records, ignored = _split_by_header_match(file_records, header)
    headers = (
        file_records.select("file").distinct().withColumn("header", F.lit(list(header)))
    )
    return _build_profile(records, headers, ignored)


def find_anomalous_values(raw_records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return the values that ``profile_records`` counts as type mismatches, with their records' other columns."""
    records, _ = _split_by_header_match(
        raw_records.withColumnRenamed("file_name", "file"), header
    )
    return odd_values(
        with_usual_types(records.drop("csv_record")), header
    ).withColumnRenamed("file", "file_name")


def _split_by_header_match(
    raw_records: DataFrame, header: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split records into those whose number of parsed ``fields`` matches the header, and the rest."""
    parsed = raw_records.withColumn(
        "fields", with_pushdown_barrier(split_fields(F.col("csv_record")))
    )
    matches_header = F.array_size("fields").eqNullSafe(len(header))
    return parsed.filter(matches_header), parsed.filter(~matches_header).drop("fields")


def _build_profile(
    records: DataFrame, headers: DataFrame, ignored: DataFrame
) -> FileProfile:
    if n_ignored := ignored.count():
        log.warning(
            "Records ignored for their quoting or their number of fields: %d", n_ignored
        )
    return FileProfile(infer_types(records, headers), ignored)


def clean_delivery(
    notes: DataFrame, cleaner: Cleaner, store: BatchStore, batch_date: date
) -> DataFrame:
    """Clean staged notes, whose ``text`` may hold arbitrary bytes, into the processed batch for ``batch_date``.

    A note that fails cleaning is passed through with ``parse_ok`` false. Each run also appends it, with the
    failure reason and a timestamp, to a Parquet error log stored alongside the batches as the ``failed`` stage.
    Returns the cleaning result for every note.
    """
    status_counts = {
        status: F.count_if(F.col("status") == status) for status in STATUSES
    }
    with scratch_scope() as scope:
        results = scope.keep(
            ScratchTable(cleaner.clean_or_pass(notes), **status_counts)
        )
    failed_df = results.rows.filter(F.col("status") == "failed")
    error_log_df = failed_df.select(
        "doc_id", "revision_date", "reason", "error_offset", F.now().alias("failed_at")
    )
    error_log_df.write.parquet(store.path("failed", batch_date), "append")
    store.write(
        "processed",
        batch_date,
        results.rows.withColumn("parse_ok", F.col("status") == "cleaned"),
    )
    log_fn = log.warning if results.totals["failed"] else log.info
    log_fn(
        "Notes of %s: %s",
        batch_date,
        ", ".join(f"{results.totals[status]} {status}" for status in STATUSES),
    )
    return results.rows
