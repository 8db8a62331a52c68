"""Streaming ingestion jobs that do not require a model.

None of them uses a watermark: notes can arrive days or years late, and late data must not be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notetriage.functions.records import file_date
from notetriage.functions.text import has_keyword
from notetriage.operators import selection
from notetriage.operators.cleaning import Cleaner
from notetriage.plans.stages import report_malformed
from notetriage.session import repartition_to_cores
from notetriage.settings import EXTRACT_KEYWORDS
from notetriage.sources.deliveries import parse_records, assemble_csv_records
from notetriage.sources.incremental import AppendTable, KeyedTable
from notetriage.sources.scratch import ScratchTable
from notetriage.streaming.runtime import StreamJob

# The aggregation state is one row per day and department, regardless of note volume.
_COUNT_PARTITIONS = 16
_MICRO_BATCHES_PER_COMPACTION = 64

_DATED_NOTE_SCHEMA = (
    "batch_date date, pt_id long, doc_id long, "
    "doc_date timestamp_ntz, revision_date timestamp_ntz, text string"
)


def build_keyword_extract_job(notes: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each keyword-matching note to its ``batch_date`` partition, even if it is late."""
    table = AppendTable(
        notes.sparkSession, f"{folder}/notes", _DATED_NOTE_SCHEMA, ["batch_date"]
    )
    keyword_notes = selection.with_batch_date(
        selection.filter_by_keywords(selection.select_note_columns(notes))
    )
    return StreamJob(
        keyword_notes,
        lambda batch_df, batch_id: table.append(batch_id, batch_df),
        folder,
        table.read,
    )


def build_new_documents_job(
    notes: DataFrame, registry: DataFrame, folder: str
) -> StreamJob:
    """Build a job that emits each unregistered, keyword-matching document once, ignoring redeliveries.

    Documents are deduplicated against the output table, which unlike a state store can grow without
    bound. Each micro-batch is pre-aggregated to one row per document before any shuffle.
    """
    schema = "doc_id long, pt_id long, revision_date timestamp_ntz"
    table = AppendTable(
        notes.sparkSession,
        f"{folder}/documents",
        schema,
        compact_every=_MICRO_BATCHES_PER_COMPACTION,
    )

    def append_new_documents(batch_df: DataFrame, batch_id: int) -> None:
        earliest_revision = F.min(F.struct("revision_date", "pt_id")).alias("first")
        documents = ScratchTable(
            batch_df.groupBy("doc_id")
            .agg(earliest_revision)
            .select("doc_id", "first.*")
        ).rows
        seen_ids = registry.select("doc_id").union(table.read().select("doc_id"))
        candidate_ids = selection.prefilter_by_load_keys(seen_ids, documents, "doc_id")
        table.append(
            batch_id, documents.join(candidate_ids.distinct(), "doc_id", "left_anti")
        )

    keyword_notes = selection.filter_by_keywords(notes.dropna(subset="doc_id"))
    stream = keyword_notes.select("doc_id", "pt_id", "revision_date")
    return StreamJob(stream, append_new_documents, folder, table.read)


def build_daily_counts_job(notes: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains counts of created, extracted and late notes per creation day and department."""
    schema = (
        "doc_day date, department string, n_created long, n_extracted long, n_late long"
    )
    table = KeyedTable(
        notes.sparkSession, f"{folder}/counts", schema, ["doc_day", "department"]
    )
    is_extracted = has_keyword(F.col("text"), EXTRACT_KEYWORDS)
    is_late = F.col("loaded_at").cast("date") > F.col("batch_date")
    counts = (
        selection.with_batch_date(notes)
        .select("*", is_extracted.alias("extracted"))
        .groupBy(F.col("doc_date").cast("date").alias("doc_day"), "department")
        .agg(
            F.count("*").alias("n_created"),
            F.count_if("extracted").alias("n_extracted"),
            F.count_if(is_late & F.col("extracted")).alias("n_late"),
        )
    )

    def upsert_counts(updated_counts: DataFrame, batch_id: int) -> None:
        # Materialize even on a replay: Spark commits its state only if the micro-batch is fully consumed.
        table.upsert(ScratchTable(updated_counts).rows, commit=batch_id)

    return StreamJob(counts, upsert_counts, folder, table.read, _COUNT_PARTITIONS)


def build_clean_batches_job(
    raw_stream: DataFrame, cleaner: Cleaner, folder: str
) -> StreamJob:
    """Build a job that cleans each raw batch file once, partitioning the output by the date in the file name.

    ``raw_stream`` contains either ``(file_name, csv_record)`` rows or the files' raw lines. Malformed
    records are dropped and their count is logged.
    """
    schema = f"{_DATED_NOTE_SCHEMA}, parse_ok boolean"
    table = AppendTable(
        raw_stream.sparkSession, f"{folder}/processed", schema, ["batch_date"]
    )
    batch_date = file_date(F.col("file_name"), "new")

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        raw_records = (
            repartition_to_cores(batch_df)
            if "csv_record" in batch_df.columns
            else assemble_csv_records(batch_df)
        )
        parsed_records = parse_records(raw_records).withColumn("batch_date", batch_date)
        valid_notes = parsed_records.filter(F.col("well_formed")).drop("well_formed")
        table.append(batch_id, cleaner.clean_and_flag(valid_notes, "text"))
        report_malformed(parsed_records, f"load {batch_id}")

    return StreamJob(
        raw_stream.filter(batch_date.isNotNull()), clean_batch, folder, table.read
    )
