"""The daily run and its stages. Each query writes its output and returns it as read back from storage."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.errors import EmptyBatchError
from notetriage.functions import dates
from notetriage.operators.scoring import Classifier
from notetriage.operators.terminology import Terminology
from notetriage.plans import stages
from notetriage.plans.maintenance import register_documents
from notetriage.plans.stages import DailyRun, backfill
from notetriage.queries.batches import DATED_RECORDS_SQL
from notetriage.queries.shared_sql import (
    IS_UNREGISTERED,
    KEYWORD_ROWS,
    cleaned_for_serving,
    score_with_model,
)
from notetriage.session import repartition_to_cores
from notetriage.settings import RUN_DATE
from notetriage.sources.archive import partition_by_day
from notetriage.sources.batches import CSV_WRITE_OPTIONS, BatchStore
from notetriage.sources.deliveries import RecordTable
from notetriage.sources.registry import Registry
from notetriage.sources.schemas import (
    BATCH_RECORDS_SCHEMA,
    CLINICAL_NOTES_SCHEMA,
    KNOWN_DOCUMENTS_SCHEMA,
    STAGED_NOTE_SCHEMA,
)
from notetriage.sources.scratch import create_scratch_folder
from notetriage.sources.warehouse import Warehouse


def daily_extract(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Stage yesterday's notes that mention radiation therapy."""
    output = output or create_scratch_folder(spark, "output").path
    staging_path = f"{output}/staging"
    stages.extract(spark, f"{data_dir}/clinical_notes.parquet", staging_path, run_date)
    return spark.read.schema(STAGED_NOTE_SCHEMA).parquet(staging_path)


def daily_filter_new(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Export the recently revised staged notes that are not yet registered as the day's CSV batch."""
    output = output or create_scratch_folder(spark, "output").path
    store = BatchStore(spark, output)
    stages.extract(
        spark, f"{data_dir}/clinical_notes.parquet", store.folder / "staging", run_date
    )
    stages.filter_new(
        store.folder / "staging", f"{data_dir}/known_documents.parquet", store, run_date
    )
    return _read_batch(store, "new", run_date)


def clean_newest_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract and clean the key sentences of each note in the latest delivered raw batch."""
    records = spark.read.schema(BATCH_RECORDS_SCHEMA).parquet(
        f"{data_dir}/batch_records.parquet"
    )
    output = output or create_scratch_folder(spark, "output").path
    warehouse = Warehouse(spark, data_dir)
    store = BatchStore(spark, output)
    report = stages.clean_batch(
        RecordTable(records), store, warehouse.serving_cleaner()
    )
    return _read_batch(store, "processed", report.batch_date)


def classify_newest_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the notes in the latest delivered processed batch for human review."""
    records = spark.read.schema(BATCH_RECORDS_SCHEMA).parquet(
        f"{data_dir}/batch_records.parquet"
    )
    output = output or create_scratch_folder(spark, "output").path
    warehouse = Warehouse(spark, data_dir)
    store = BatchStore(spark, output)
    report = stages.classify_batch(RecordTable(records), store, warehouse.scorer())
    return _read_batch(store, "classified", report.batch_date)


def daily_triage_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Extract, filter, clean and classify one day's notes into the review batch."""
    daily_run = _build_daily_run(spark, data_dir, run_date, output)
    daily_run.run()
    return _read_batch(daily_run.store, "classified", run_date)


def terminology_triage_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run the daily pipeline using the model's multi-token terms that indicate prior treatment as keywords.

    These terms select the notes, and sentences containing them are scored even if they do not mention radiation.
    """
    terms = Warehouse(spark, data_dir).model_terms()
    evidence_terms = Terminology(
        terms.filter((F.col("coefficient") > 0) & F.col("term").contains(" ")).select(
            "term"
        )
    )
    daily_run = _build_daily_run(spark, data_dir, run_date, output)
    classifier = Classifier(
        replace(daily_run.classifier.cleaner, terminology=evidence_terms),
        daily_run.classifier.scorer,
    )
    replace(daily_run, keywords=evidence_terms, classifier=classifier).run()
    return _read_batch(daily_run.store, "classified", run_date)


def daily_run_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate crash recovery: interrupt a run during cleaning, resume it twice, and return per-stage totals."""
    daily_run = _build_daily_run(spark, data_dir, run_date, None)
    with suppress(_SimulatedCrash):
        replace(
            daily_run, store=_CrashingBatchStore(spark, daily_run.store.folder.path)
        ).run()
    for _ in range(2):
        with suppress(EmptyBatchError):
            daily_run.run(resume=True)
    return daily_run.reconcile()


def backfill_daily_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the review batches for all past run dates in one job, including late-arriving notes."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    registry = Registry(spark, f"{data_dir}/known_documents.parquet")
    output = output or create_scratch_folder(spark, "output").path
    warehouse = Warehouse(spark, data_dir)
    store = BatchStore(spark, output)
    backfill(repartition_to_cores(notes), registry, warehouse.classifier(), store)
    return store.read_all("classified").drop("doc_date", "text")


def partitioned_extract(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Partition the archive by creation date, then stage yesterday's keyword notes from that day's partition."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    folder = create_scratch_folder(spark, "output")
    partition_by_day(notes, folder / "archive")
    stages.extract(spark, folder / "archive", folder / "staging", run_date)
    return spark.read.schema(STAGED_NOTE_SCHEMA).parquet(folder / "staging")


def bucketed_registry_runs(
    spark: SparkSession,
    data_dir: str,
    last: date = RUN_DATE,
    n_days: int = 2,
    n_buckets: int | None = None,
) -> DataFrame:
    """Migrate the registry to a bucketed layout, then export and register new notes for consecutive days."""
    known_documents = spark.read.schema(KNOWN_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/known_documents.parquet"
    )
    store = BatchStore(spark, create_scratch_folder(spark, "output").path)
    registry = Registry.in_buckets(
        known_documents, store.folder / "registry", n_buckets
    )
    staging_path = store.folder / "staging"
    for run_date in (last - timedelta(days) for days in reversed(range(n_days))):
        stages.extract(
            spark, f"{data_dir}/clinical_notes.parquet", staging_path, run_date
        )
        stages.filter_new(staging_path, registry.location, store, run_date)
        register_documents(store.read("new", run_date), registry.location, run_date)
    return store.read_all("new")


def fed_archive_runs(
    spark: SparkSession, data_dir: str, last: date = RUN_DATE, n_days: int = 2
) -> DataFrame:
    """Migrate to a partitioned archive and a bucketed registry, then run several days with late-arriving notes.

    Each run adds newly loaded notes to the archive, exports yesterday's new notes together with those that
    arrived too late for their original run, and registers them.
    """
    feed_path = f"{data_dir}/clinical_notes.parquet"
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(feed_path)
    known_documents = spark.read.schema(KNOWN_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/known_documents.parquet"
    )
    store = BatchStore(spark, create_scratch_folder(spark, "output").path)
    archive_path, registry_path, staging_path = (
        store.folder / name for name in ("archive", "registry", "staging")
    )
    partition_by_day(
        notes.filter(
            F.col("loaded_at") < dates.start_of_day(dates.day(last - timedelta(n_days)))
        ),
        archive_path,
    )
    Registry.in_buckets(known_documents, registry_path)
    for run_date in (last - timedelta(days) for days in reversed(range(n_days))):
        stages.extract(spark, archive_path, staging_path, run_date, feed=feed_path)
        stages.filter_new(staging_path, registry_path, store, run_date, with_late=True)
        register_documents(store.read("new", run_date), registry_path, run_date)
    return store.read_all("new")


def _build_daily_run(
    spark: SparkSession, data_dir: str, run_date: date, output: str | None
) -> DailyRun:
    output = output or create_scratch_folder(spark, "output").path
    warehouse = Warehouse(spark, data_dir)
    store = BatchStore(spark, output)
    return DailyRun(
        run_date,
        source=f"{data_dir}/clinical_notes.parquet",
        registry=f"{data_dir}/known_documents.parquet",
        staging=store.folder / "staging",
        store=store,
        classifier=warehouse.classifier(),
    )


def _read_batch(store: BatchStore, stage: str, batch_date: date) -> DataFrame:
    return store.read(stage, batch_date).select(
        dates.day(batch_date).alias("batch_date"), "*"
    )


class _SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` so that retry handlers do not catch it."""


class _CrashingBatchStore(BatchStore):
    """Crashes after writing the processed batch's data files, without writing its ``_SUCCESS`` marker."""

    def write(self, stage: str, batch_date: date, df: DataFrame) -> int:
        if stage != "processed":
            return super().write(stage, batch_date, df)
        no_marker_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
        }
        df.write.options(**CSV_WRITE_OPTIONS, **no_marker_options).csv(
            self.path(stage, batch_date), mode="overwrite"
        )
        raise _SimulatedCrash


# Equivalent DuckDB SQL, used by the tests as the reference for the queries above.

_NOTE_COLUMNS = "batch_date, pt_id, doc_id, doc_date, revision_date"


def _latest_batch_sql(stage: str) -> str:
    return f"""
    FROM (FROM ({DATED_RECORDS_SQL}) WHERE stage = '{stage}'
          QUALIFY batch_date = max(batch_date) OVER ())
    WHERE well_formed"""


STAGED_NOTES_SQL = f"""
SELECT pt_id, doc_id, doc_date, revision_date, text {KEYWORD_ROWS}
AND doc_date::DATE = DATE '2024-01-30'"""

NEW_BATCH_SQL = f"""
SELECT DATE '2024-01-31' AS batch_date, * FROM ({STAGED_NOTES_SQL})
WHERE revision_date::DATE >= DATE '2024-01-24' AND {IS_UNREGISTERED}"""

SUCCESSIVE_BATCHES_SQL = f"""
SELECT doc_date::DATE + 1 AS batch_date, pt_id, doc_id, doc_date, revision_date, text {KEYWORD_ROWS}
AND batch_date IN (DATE '2024-01-30', DATE '2024-01-31') AND revision_date::DATE >= batch_date - 7 AND {IS_UNREGISTERED}
QUALIFY doc_id IS NULL OR batch_date = min(batch_date) OVER (PARTITION BY doc_id)"""

BATCHES_WITH_LATE_NOTES_SQL = f"""
SELECT greatest(doc_date, loaded_at)::DATE + 1 AS batch_date, pt_id, doc_id, doc_date, revision_date, text
{KEYWORD_ROWS} AND batch_date IN (DATE '2024-01-30', DATE '2024-01-31')
AND revision_date::DATE >= doc_date::DATE - 6 AND {IS_UNREGISTERED}
QUALIFY doc_id IS NULL OR batch_date = min(batch_date) OVER (PARTITION BY doc_id)"""

CLEANED_LATEST_BATCH_SQL = f"""
SELECT {_NOTE_COLUMNS}, parsed_text AS text, parsed_text IS NOT NULL AS parse_ok
FROM ({cleaned_for_serving(_latest_batch_sql("new"))})"""

_PROCESSED_BATCH_SQL = (
    f"SELECT *, text AS parsed_text FROM ({_latest_batch_sql('processed')})"
)
CLASSIFIED_LATEST_BATCH_SQL = f"SELECT {_NOTE_COLUMNS}, text, predicted_label FROM ({score_with_model(_PROCESSED_BATCH_SQL)})"

REVIEW_BATCH_SQL = f"""
SELECT {_NOTE_COLUMNS}, parsed_text AS text, predicted_label
FROM ({score_with_model(cleaned_for_serving(NEW_BATCH_SQL))})"""

_CONTAINS_EVIDENCE_TEMPLATE = (
    "list_bool_or(list_transform(evidence, lambda term: contains(lower({}), term)))"
)
_NEW_WITH_EVIDENCE = f"""
SELECT DATE '2024-01-31' AS batch_date, * FROM clinical_notes, (
    SELECT list(lower(term)) AS evidence FROM model_terms
    WHERE model_name = 'current' AND coefficient > 0 AND term LIKE '% %')
WHERE doc_date::DATE = DATE '2024-01-30' AND revision_date::DATE >= DATE '2024-01-24' AND {IS_UNREGISTERED}
AND {_CONTAINS_EVIDENCE_TEMPLATE.format("text")}"""
EVIDENCE_BATCH_SQL = f"""
SELECT {_NOTE_COLUMNS}, parsed_text AS text, predicted_label
FROM ({score_with_model(cleaned_for_serving(_NEW_WITH_EVIDENCE, _CONTAINS_EVIDENCE_TEMPLATE.format("sentence")))})"""

_STATS_AGGREGATES = """count(*) AS n_rows, count(DISTINCT doc_id) AS n_documents,
    coalesce(sum(length(text)), 0)::BIGINT AS n_chars"""
STAGE_STATS_SQL = f"""
WITH review AS MATERIALIZED ({REVIEW_BATCH_SQL})
SELECT 'staged' AS stage, {_STATS_AGGREGATES}, NULL::BIGINT AS n_positive FROM ({STAGED_NOTES_SQL})
UNION ALL SELECT 'new', {_STATS_AGGREGATES}, NULL FROM ({NEW_BATCH_SQL})
UNION ALL SELECT 'processed', {_STATS_AGGREGATES}, NULL FROM review
UNION ALL SELECT 'classified', {_STATS_AGGREGATES}, count(*) FILTER (predicted_label = 1) FROM review"""

_DUE_ON_ANY_DATE = f"""
SELECT doc_date::DATE + 1 AS batch_date, * {KEYWORD_ROWS}
AND revision_date::DATE >= doc_date::DATE - 6 AND {IS_UNREGISTERED}"""
BACKFILLED_BATCHES_SQL = f"""
SELECT batch_date, pt_id, doc_id, revision_date, predicted_label
FROM ({score_with_model(cleaned_for_serving(_DUE_ON_ANY_DATE))})"""
