"""Queries that maintain the document registry, current note versions, vocabularies and models."""

from __future__ import annotations

from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.functions import dates
from notetriage.operators import selection
from notetriage.operators.scoring import Scorer, score_with_models
from notetriage.operators.versions import reviewed_documents
from notetriage.plans import maintenance
from notetriage.plans.maintenance import PurgeableNoteStore
from notetriage.queries.daily import NEW_BATCH_SQL
from notetriage.queries.shared_sql import (
    CLEANED_EXAMPLES,
    CURRENT_VERSIONS,
    KEYWORD_ROWS,
    REVIEWED_ROWS,
    VERDICTS,
    clean_for_training,
    score_with_all_models,
    count_terms,
)
from notetriage.session import run_concurrently, repartition_to_cores
from notetriage.settings import RUN_DATE
from notetriage.sources.models import load_model, save_model, save_vocabulary
from notetriage.sources.schemas import (
    CLINICAL_NOTES_SCHEMA,
    KNOWN_DOCUMENTS_SCHEMA,
    LABELED_NOTES_SCHEMA,
    REVIEW_DECISIONS_SCHEMA,
)
from notetriage.sources.scratch import create_scratch_folder
from notetriage.sources.warehouse import Warehouse


def register_new_documents(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Insert the daily batch into a copy of the registry, running twice to demonstrate idempotency."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    registry_df = spark.read.schema(KNOWN_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/known_documents.parquet"
    )
    registry_copy_path = create_scratch_folder(spark, "output") / "registry"
    existing_df = registry_df.withColumn("inserted", F.lit(False))
    existing_df.write.parquet(registry_copy_path)
    created_yesterday_df = selection.filter_created_yesterday(notes_df, run_date)
    batch_df = selection.filter_by_keywords(
        selection.filter_recently_revised(created_yesterday_df, run_date)
    )
    for _ in range(2):
        maintenance.register_documents(batch_df, registry_copy_path, run_date)
    return spark.read.schema(existing_df.schema).parquet(registry_copy_path)


def merge_review_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert review decisions into the registry, keeping one row per document with its latest verdict."""
    registry_df = spark.read.schema(KNOWN_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/known_documents.parquet"
    )
    decisions_df = spark.read.schema(REVIEW_DECISIONS_SCHEMA).parquet(
        f"{data_dir}/review_decisions.parquet"
    )
    output = output or create_scratch_folder(spark, "output").path
    verdict_registry = maintenance.VerdictRegistry(spark, f"{output}/verdicts")
    verdict_registry.merge_known(registry_df)
    verdict_registry.merge_decisions(decisions_df)
    return verdict_registry.read()


def merge_note_revisions(
    spark: SparkSession,
    data_dir: str,
    second_load_from: date = date(2024, 1, 24),
    output: str | None = None,
) -> DataFrame:
    """Merge two incremental loads into a table of each document's current version."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    output = output or create_scratch_folder(spark, "output").path
    current_notes_table = maintenance.CurrentNotesTable(
        spark, f"{output}/current_notes"
    )
    is_first_load = F.col("loaded_at") < dates.start_of_day(dates.day(second_load_from))
    current_notes_table.merge(notes_df.filter(is_first_load))
    current_notes_table.merge(notes_df.filter(~is_first_load))
    return current_notes_table.read()


def purge_reviewed_notes(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Store keyword notes by day, purge reviewed ones twice (idempotent), and return the rest plus the purge log."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    decisions_df = spark.read.schema(REVIEW_DECISIONS_SCHEMA).parquet(
        f"{data_dir}/review_decisions.parquet"
    )
    output = output or create_scratch_folder(spark, "output").path
    batched_df = selection.with_batch_date(selection.filter_by_keywords(notes_df))
    note_store = PurgeableNoteStore(batched_df, output)
    for _ in range(2):
        note_store.purge(decisions_df, cutoff)
    purge_log_df = note_store.log.read().withColumn("purged", F.lit(True))
    combined_df = (
        note_store.remaining()
        .withColumn("purged", F.lit(False))
        .unionByName(purge_log_df, allowMissingColumns=True)
    )
    return combined_df.select(
        "batch_date", "doc_id", "revision_date", "pt_id", "text", "purged"
    )


def vocabulary_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the training vocabulary, then update it incrementally with the documents that have a verdict."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    examples_df = spark.read.schema(LABELED_NOTES_SCHEMA).parquet(
        f"{data_dir}/labeled_notes.parquet"
    )
    decisions_df = spark.read.schema(REVIEW_DECISIONS_SCHEMA).parquet(
        f"{data_dir}/review_decisions.parquet"
    )
    output = output or create_scratch_folder(spark, "output").path
    warehouse = Warehouse(spark, data_dir)
    path = f"{output}/vocabulary"
    settings = warehouse.text_settings
    save_vocabulary(
        maintenance.build_vocabulary(repartition_to_cores(examples_df), settings), path
    )
    reviewed_df = reviewed_documents(notes_df, decisions_df)
    return maintenance.extend_vocabulary(path, reviewed_df, settings).terms


def model_save_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each saved model to files, reload it, and score the labelled notes with the reloaded models."""
    examples_df = spark.read.schema(LABELED_NOTES_SCHEMA).parquet(
        f"{data_dir}/labeled_notes.parquet"
    )
    output = output or create_scratch_folder(spark, "output").path
    warehouse = Warehouse(spark, data_dir)
    output_dir = output

    def save_and_reload(name: str) -> Scorer:
        path = f"{output_dir}/model={quote(name, safe='')}"
        save_model(warehouse.model(name), path)
        return Scorer(load_model(spark, path))

    model_names = list(warehouse.intercepts)
    scorers = run_concurrently(
        spark, (partial(save_and_reload, name) for name in model_names)
    )
    scored_df = score_with_models(
        repartition_to_cores(examples_df), dict(zip(model_names, scorers))
    )
    return scored_df.select("model_name", "example_id", "margin", "predicted_label")


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

EXTENDED_REGISTRY_SQL = f"""
SELECT doc_id, recorded_at, false AS inserted FROM known_documents
UNION ALL
SELECT DISTINCT doc_id, TIMESTAMP '2024-01-31', true FROM ({NEW_BATCH_SQL})
WHERE doc_id IS NOT NULL"""

VERDICT_REGISTRY_SQL = f"""
WITH known AS (
    SELECT doc_id, min(recorded_at) AS recorded_at, true AS was_known
    FROM known_documents WHERE doc_id IS NOT NULL GROUP BY doc_id)
SELECT doc_id, recorded_at, verdict, reviewed_at,
       CASE WHEN was_known IS NULL THEN 'inserted'
            WHEN verdict IS NULL THEN 'unchanged' ELSE 'updated' END AS action
FROM known FULL JOIN ({VERDICTS}) USING (doc_id)"""

CURRENT_NOTES_SQL = f"""
SELECT doc_id, pt_id, doc_date, revision_date, text, department, loaded_at
FROM ({CURRENT_VERSIONS})"""

_COMBINED_CORPUS_SQL = f"""
SELECT text, true AS is_old FROM labeled_notes UNION ALL SELECT text, false FROM ({REVIEWED_ROWS})"""
_CLEANED_CORPUS_SQL = (
    f"SELECT is_old, parsed_text FROM ({clean_for_training(_COMBINED_CORPUS_SQL)})"
)
MERGED_VOCABULARY_SQL = f"""
SELECT term, count(*) FILTER (is_old) AS old_df, count(*) AS df,
       ln((1 + (SELECT count(*) FROM ({_COMBINED_CORPUS_SQL}))) / (1 + count(*))) + 1 AS idf
FROM ({count_terms(_CLEANED_CORPUS_SQL)}) GROUP BY term"""

MARGINS_BY_MODEL_SQL = f"""
SELECT model_name, example_id, margin, predicted_label FROM ({score_with_all_models(CLEANED_EXAMPLES)})"""

PURGED_NOTES_SQL = f"""
SELECT doc_date::DATE + 1 AS batch_date, doc_id, revision_date,
       if(purged, NULL, pt_id) AS pt_id, if(purged, NULL, text) AS text, purged
FROM (SELECT *, EXISTS (
          FROM review_decisions AS decision
          WHERE decision.doc_id = clinical_notes.doc_id AND label IN (0, 1)
            AND reviewed_at >= loaded_at AND reviewed_at < TIMESTAMP '2024-01-31') AS purged
      {KEYWORD_ROWS} AND doc_date IS NOT NULL)"""
