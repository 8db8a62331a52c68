"""Queries that apply the saved classifier to the archive: predictions, explanations, patients and review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from notetriage.functions.weights import round_for_ranking
from notetriage.operators import evaluation, patients
from notetriage.operators.cleaning import Cleaner
from notetriage.operators.doses import build_dose_history
from notetriage.operators.ordering import with_position
from notetriage.operators.sampling import filter_valid_labels
from notetriage.operators.scoring import Scorer
from notetriage.operators.selection import filter_by_keywords
from notetriage.operators.versions import current_keyword_versions
from notetriage.plans.reporting import report_count
from notetriage.queries import shared_sql as sql
from notetriage.session import run_concurrently, repartition_to_cores
from notetriage.sources.batches import CSV_WRITE_OPTIONS
from notetriage.sources.schemas import (
    CLINICAL_NOTES_SCHEMA,
    KNOWN_DOCUMENTS_SCHEMA,
    REVIEW_DECISIONS_SCHEMA,
)
from notetriage.sources.scratch import ScratchTable, create_scratch_folder
from notetriage.sources.warehouse import Warehouse


def score_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every keyword note in the archive."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    tables = Warehouse(spark, data_dir)
    scored = tables.classifier().classify(
        filter_by_keywords(repartition_to_cores(notes))
    )
    return scored.select(
        "pt_id", "doc_id", "doc_date", "revision_date", "margin", "predicted_label"
    )


def tfidf_saved_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the keyword notes using the saved model's vocabulary and IDF."""
    return _compute_term_weights(spark, data_dir).select(
        "doc_id", "revision_date", "term", "weight"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model term's importance and its total contribution to the archive's scores."""
    tables = Warehouse(spark, data_dir)
    return evaluation.feature_importance(
        tables.model_terms(), _compute_term_weights(spark, data_dir)
    )


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the saved classifier's top ``k`` terms by absolute coefficient."""
    return evaluation.top_features(Warehouse(spark, data_dir).model_terms(), k)


def prediction_explanations(
    spark: SparkSession, data_dir: str, n_terms: int = 3
) -> DataFrame:
    """Return the terms with the largest absolute contribution to each document's score."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    tables = Warehouse(spark, data_dir)
    cleaner, scorer = _load_cleaner_and_scorer(tables)
    cleaned = cleaner.clean(current_keyword_versions(notes))
    return scorer.explain(cleaned, "doc_id", n_terms)


def patient_prior_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's prior-treatment flag and earliest positive note."""
    return patients.summarize_prior_treatment(score_notes(spark, data_dir))


def patient_earlier_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each note, the count and latest date of the patient's earlier positive notes."""
    return patients.with_earlier_evidence(score_notes(spark, data_dir))


def patient_dose_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the radiation doses that each patient's notes report as received, with their source and total."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    return build_dose_history(
        repartition_to_cores(notes), Warehouse(spark, data_dir).classifier()
    )


def review_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the unregistered, unreviewed keyword documents to CSV, most likely prior treatment first.

    Reading the part files in filename order gives the queue order.
    """
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    registry = spark.read.schema(KNOWN_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/known_documents.parquet"
    )
    decisions = spark.read.schema(REVIEW_DECISIONS_SCHEMA).parquet(
        f"{data_dir}/review_decisions.parquet"
    )
    output = output or create_scratch_folder(spark, "output").path
    tables = Warehouse(spark, data_dir)
    excluded_ids = registry.select("doc_id").union(
        filter_valid_labels(decisions).select("doc_id")
    )
    pending = current_keyword_versions(notes, excluded_ids)
    scored = (
        tables.classifier()
        .classify(pending)
        .select("doc_id", "pt_id", "margin", "predicted_label")
    )
    ranked = with_position(
        ScratchTable(scored).rows, [round_for_ranking(F.col("margin")).desc(), "doc_id"]
    )
    queue = ranked.select(
        "doc_id",
        "pt_id",
        (F.col("position") + 1).alias("position"),
        "margin",
        "predicted_label",
    )

    observation = Observation()
    sorted_queue = queue.orderBy("position").observe(
        observation, F.count("*").alias("rows")
    )
    sorted_queue.write.options(**CSV_WRITE_OPTIONS).csv(
        f"{output}/review_queue", mode="overwrite"
    )
    report_count("Documents awaiting review", observation.get["rows"])
    return queue


def _load_cleaner_and_scorer(tables: Warehouse) -> tuple[Cleaner, Scorer]:
    return tuple(
        run_concurrently(
            tables.spark, [tables.serving_cleaner, lambda: Scorer(tables.weights_of())]
        )
    )


def _compute_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    cleaner, scorer = _load_cleaner_and_scorer(Warehouse(spark, data_dir))
    return scorer.weights(
        cleaner.clean(filter_by_keywords(repartition_to_cores(notes)))
    )


# DuckDB reference SQL that the tests use to validate the queries above.

_WEIGHTS = sql.term_weights(sql.CLEANED_KEYWORD_ROWS)

NOTE_SCORES_SQL = f"""
SELECT pt_id, doc_id, doc_date, revision_date, margin, predicted_label
FROM ({sql.SCORED_KEYWORD_ROWS})"""

SAVED_VOCABULARY_WEIGHTS_SQL = (
    f"SELECT doc_id, revision_date, term, weight FROM ({_WEIGHTS})"
)

FEATURE_IMPORTANCE_SQL = f"""
SELECT term AS feature, abs(coefficient) AS importance, count(weight) AS n_notes,
       coalesce(sum(weight), 0) * coefficient AS total_contribution
FROM model_terms LEFT JOIN ({_WEIGHTS}) USING (term, coefficient)
WHERE model_name = 'current' GROUP BY term, coefficient"""

TOP_FEATURES_SQL = """
SELECT (row_number() OVER (ORDER BY abs(coefficient) DESC, term))::INT AS rank, term AS feature,
       coefficient, abs(coefficient) AS importance
FROM model_terms WHERE model_name = 'current' QUALIFY rank <= 10"""

EXPLANATIONS_SQL = f"""
SELECT doc_id,
       (row_number() OVER (PARTITION BY doc_id
                           ORDER BY round(abs(weight * coefficient), 9) DESC, term))::INT AS rank,
       term, weight * coefficient AS contribution
FROM ({sql.term_weights(sql.cleaned_for_serving(sql.CURRENT_KEYWORD_ROWS))}) QUALIFY rank <= 3"""

PRIOR_TREATMENT_SQL = f"""
SELECT pt_id, max(predicted_label) AS prior_rt, count(DISTINCT doc_id) AS n_documents,
       count(DISTINCT doc_id) FILTER (predicted_label = 1) AS n_positive_documents,
       min(doc_date) FILTER (predicted_label = 1) AS evidence_date,
       first(doc_id ORDER BY doc_date NULLS LAST, doc_id NULLS LAST)
           FILTER (predicted_label = 1) AS evidence_doc_id
FROM ({NOTE_SCORES_SQL}) WHERE pt_id IS NOT NULL GROUP BY pt_id"""

EARLIER_EVIDENCE_SQL = f"""
SELECT pt_id, doc_id, doc_date, predicted_label,
       count(*) FILTER (predicted_label = 1) OVER earlier AS n_earlier_positive,
       max(doc_date) FILTER (predicted_label = 1) OVER earlier AS last_positive_date
FROM ({NOTE_SCORES_SQL}) WHERE pt_id IS NOT NULL AND doc_date IS NOT NULL
WINDOW earlier AS (PARTITION BY pt_id ORDER BY doc_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

_PENDING_REVIEW_SQL = f"""{sql.CURRENT_KEYWORD_ROWS} AND {sql.IS_UNREGISTERED}
AND doc_id NOT IN (SELECT doc_id FROM ({sql.VERDICTS}))"""
REVIEW_QUEUE_SQL = f"""
SELECT doc_id, pt_id, row_number() OVER (ORDER BY round(margin, 9) DESC, doc_id) AS position,
       margin, predicted_label
FROM ({sql.score_with_model(sql.cleaned_for_serving(_PENDING_REVIEW_SQL))})"""

_DOSE_SENTENCES_SQL = f"""
FROM (SELECT pt_id, doc_id, doc_date, unnest({sql.SENTENCES}) AS text FROM ({sql.CURRENT_VERSIONS}))
WHERE pt_id IS NOT NULL AND contains(lower(text), 'gy')"""
DOSE_HISTORY_SQL = rf"""
WITH around AS (
    SELECT pt_id, doc_id, doc_date, unnest(parts[:-2]) AS before, unnest(parts[2:]) AS after
    FROM (SELECT *, string_split(lower(text), 'gy') AS parts
          FROM ({sql.score_with_model(sql.cleaned_for_serving(_DOSE_SENTENCES_SQL))}) WHERE predicted_label = 1)),
doses AS (
    SELECT pt_id, doc_id, doc_date, round(100 * try_cast(number AS DOUBLE))::INT AS dose_cgy,
           coalesce(try_cast(regexp_extract(after, '^ in (\d\d?) fx', 1) AS INT),
                    try_cast(regexp_extract(after, '^/(\d\d?) fractions', 1) AS INT)) AS fractions
    FROM (SELECT *, regexp_extract(before, '([0-9.]+) ?$', 1) AS number FROM around)
    WHERE regexp_full_match(number, '\d\d?\d?(\.\d\d?)?') AND NOT regexp_matches(after, '^\pL'))
SELECT pt_id, dose_cgy, fractions, count(DISTINCT doc_id) AS n_documents,
       first(doc_id ORDER BY doc_date NULLS LAST, doc_id) AS first_doc_id,
       (sum(dose_cgy) OVER (PARTITION BY pt_id))::BIGINT AS total_cgy
FROM doses GROUP BY pt_id, dose_cgy, fractions"""
