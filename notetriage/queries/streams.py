"""Streaming queries that run until all available warehouse files have been processed.

When rerun with the same ``output``, a query resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notetriage.queries import shared_sql as sql
from notetriage.queries.batches import DATED_RECORDS_SQL
from notetriage.sources.schemas import (
    BATCH_RECORDS_SCHEMA,
    CLINICAL_NOTES_SCHEMA,
    KNOWN_DOCUMENTS_SCHEMA,
    REVIEW_DECISIONS_SCHEMA,
)
from notetriage.sources.scratch import create_scratch_folder
from notetriage.sources.warehouse import Warehouse
from notetriage.streaming import intake, predictions
from notetriage.streaming.runtime import read_parquet_stream

# Maximum files per micro-batch when processing a backlog. Each micro-batch is committed before the next starts.
FILES_PER_LOAD = 1_000


def stream_keyword_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract keyword notes into dated batches as they arrive, so that late-arriving notes are not missed."""
    output = output or create_scratch_folder(spark, "output").path
    notes = read_parquet_stream(
        spark,
        f"{data_dir}/clinical_notes.parquet",
        CLINICAL_NOTES_SCHEMA,
        FILES_PER_LOAD,
    )
    return intake.build_keyword_extract_job(notes, output).catch_up()


def stream_new_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each unregistered keyword document exactly once."""
    registry = spark.read.schema(KNOWN_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/known_documents.parquet"
    )
    output = output or create_scratch_folder(spark, "output").path
    notes = read_parquet_stream(
        spark,
        f"{data_dir}/clinical_notes.parquet",
        CLINICAL_NOTES_SCHEMA,
        FILES_PER_LOAD,
    )
    return intake.build_new_documents_job(notes, registry, output).catch_up()


def stream_classify_notes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select, clean and classify notes as they arrive, without a daily schedule."""
    registry = spark.read.schema(KNOWN_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/known_documents.parquet"
    )
    output = output or create_scratch_folder(spark, "output").path
    tables = Warehouse(spark, data_dir)
    notes = read_parquet_stream(
        spark,
        f"{data_dir}/clinical_notes.parquet",
        CLINICAL_NOTES_SCHEMA,
        FILES_PER_LOAD,
    )
    return predictions.build_classify_notes_job(
        notes, registry, tables.classifier(), output
    ).catch_up()


def stream_clean_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean every raw batch once as it arrives, rather than only the latest batch."""
    output = output or create_scratch_folder(spark, "output").path
    tables = Warehouse(spark, data_dir)
    records = read_parquet_stream(
        spark, f"{data_dir}/batch_records.parquet", BATCH_RECORDS_SCHEMA, FILES_PER_LOAD
    )
    job = intake.build_clean_batches_job(records, tables.serving_cleaner(), output)
    return job.catch_up().select("batch_date", "pt_id", "doc_id", "text")


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running note counts per day and department, so that a stalled feed is visible immediately."""
    output = output or create_scratch_folder(spark, "output").path
    notes = read_parquet_stream(
        spark,
        f"{data_dir}/clinical_notes.parquet",
        CLINICAL_NOTES_SCHEMA,
        FILES_PER_LOAD,
    )
    return intake.build_daily_counts_job(notes, output).catch_up()


def stream_patient_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep each patient's prior-treatment flag up to date as their notes arrive."""
    output = output or create_scratch_folder(spark, "output").path
    tables = Warehouse(spark, data_dir)
    notes = read_parquet_stream(
        spark,
        f"{data_dir}/clinical_notes.parquet",
        CLINICAL_NOTES_SCHEMA,
        FILES_PER_LOAD,
    )
    return predictions.build_patient_status_job(
        notes, tables.classifier(), output
    ).catch_up()


def stream_review_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join incoming review decisions to the corresponding predictions."""
    output = output or create_scratch_folder(spark, "output").path
    tables = Warehouse(spark, data_dir)
    notes = read_parquet_stream(
        spark,
        f"{data_dir}/clinical_notes.parquet",
        CLINICAL_NOTES_SCHEMA,
        FILES_PER_LOAD,
    )
    decisions = read_parquet_stream(
        spark,
        f"{data_dir}/review_decisions.parquet",
        REVIEW_DECISIONS_SCHEMA,
        FILES_PER_LOAD,
    )
    return predictions.build_review_feedback_job(
        notes, decisions, tables.classifier(), output
    ).catch_up()


# DuckDB reference SQL that the tests use to validate the queries above.

DATED_KEYWORD_NOTES_SQL = f"""
SELECT doc_date::DATE + 1 AS batch_date, pt_id, doc_id, doc_date, revision_date, text
{sql.KEYWORD_ROWS} AND doc_date IS NOT NULL"""

# When all rows arrive in one micro-batch, each document is emitted with its earliest revision.
ANNOUNCED_DOCUMENTS_SQL = f"""
SELECT doc_id, pt_id, revision_date {sql.KEYWORD_ROWS} AND doc_id IS NOT NULL AND {sql.IS_UNREGISTERED}
QUALIFY row_number() OVER (
    PARTITION BY doc_id ORDER BY revision_date NULLS FIRST, pt_id NULLS FIRST) = 1"""

_DUE_ON_ARRIVAL = f"""{sql.KEYWORD_ROWS}
AND revision_date::DATE >= loaded_at::DATE - 7 AND {sql.IS_UNREGISTERED}"""
REVIEW_TABLE_SQL = f"""
SELECT loaded_at::DATE AS batch_date, pt_id, doc_id, revision_date, parsed_text AS text,
       predicted_label
FROM ({sql.score_with_model(sql.cleaned_for_serving(_DUE_ON_ARRIVAL))})"""

_RAW_RECORDS = f"FROM ({DATED_RECORDS_SQL}) WHERE stage = 'new' AND well_formed"
CLEANED_BATCHES_SQL = f"""
SELECT batch_date, pt_id, doc_id, parsed_text AS text
FROM ({sql.cleaned_for_serving(_RAW_RECORDS)})"""

DAILY_COUNTS_SQL = f"""
SELECT doc_date::DATE AS doc_day, department, count(*) AS n_created,
       count(*) FILTER (extracted) AS n_extracted,
       count(*) FILTER (extracted AND loaded_at::DATE - doc_date::DATE >= 2) AS n_late
FROM (SELECT *, {sql.IS_KEYWORD_NOTE} AS extracted FROM clinical_notes)
WHERE doc_date IS NOT NULL GROUP BY ALL"""

PATIENT_STATUS_SQL = f"""
SELECT pt_id, count(*) AS n_notes, count(*) FILTER (predicted_label = 1) AS n_positive,
       max(predicted_label) AS prior_rt,
       min(doc_date) FILTER (predicted_label = 1) AS first_positive_date
FROM ({sql.SCORED_KEYWORD_ROWS}) WHERE pt_id IS NOT NULL GROUP BY pt_id"""

FEEDBACK_PAIRS_SQL = f"""
SELECT doc_id, revision_date, review_id, predicted_label, label, predicted_label = label AS agrees
FROM ({sql.SCORED_KEYWORD_ROWS}) JOIN review_decisions USING (doc_id)
WHERE label IN (0, 1) AND reviewed_at BETWEEN loaded_at AND loaded_at + INTERVAL 168 HOUR"""
