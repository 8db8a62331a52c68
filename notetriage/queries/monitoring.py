"""Queries that monitor the model and its input for vocabulary drift and prediction changes.

The ``approx_`` queries scan every row but shuffle only small summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.operators.cleaning import TRAINING_CLEANER
from notetriage.operators.evaluation import label_grid
from notetriage.operators.ordering import with_preceding_aggregates
from notetriage.operators.scoring import Classifier
from notetriage.operators.selection import filter_by_keywords
from notetriage.operators.versions import revised_versions
from notetriage.operators.vocabulary import compute_partial_frequencies
from notetriage.queries import shared_sql as sql
from notetriage.session import run_concurrently, repartition_to_cores
from notetriage.sources.schemas import CLINICAL_NOTES_SCHEMA
from notetriage.sources.scratch import ScratchTable, scratch_scope
from notetriage.sources.warehouse import Warehouse

# 2**14 registers give a HyperLogLog sketch a relative standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often predicted labels differ between training and serving text cleaning."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    warehouse = Warehouse(spark, data_dir)
    serving_classifier = warehouse.classifier()
    comparison_df = filter_by_keywords(repartition_to_cores(notes_df))
    scorer = serving_classifier.scorer
    for prefix, cleaner in (
        ("train", Classifier.as_trained(scorer).cleaner),
        ("serve", serving_classifier.cleaner),
    ):
        scored_df = scorer.score(
            cleaner.clean(comparison_df, f"{prefix}_text"),
            f"{prefix}_text",
            f"{prefix}_",
        )
        comparison_df = scored_df.withColumnRenamed(
            f"{prefix}_predicted_label", f"{prefix}_label"
        )
    count_conditions = {
        "n_notes": F.lit(True),
        "n_same_text": F.col("train_text") == F.col("serve_text"),
    }
    return label_grid(comparison_df, "train_label", "serve_label", count_conditions)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vocabulary coverage and positive prediction rate to monitor drift."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    warehouse = Warehouse(spark, data_dir)
    classifier = warehouse.classifier()
    dated_notes_df = filter_by_keywords(repartition_to_cores(notes_df)).filter(
        F.col("doc_date").isNotNull()
    )
    cleaned_df = classifier.cleaner.clean(dated_notes_df, "text")
    scored_df = classifier.scorer.score_with_coverage(cleaned_df, "text")
    return scored_df.groupBy(F.col("doc_date").cast("date").alias("doc_day")).agg(
        F.count("*").alias("n_notes"),
        F.sum("n_terms").alias("n_terms"),
        F.sum("n_known").alias("n_known"),
        F.try_divide(F.sum("n_known"), F.sum("n_terms")).alias("coverage"),
        F.count_if(F.col("n_known") == 0).alias("n_without_known"),
        F.avg("predicted_label").alias("positive_share"),
    )


def model_label_changes(
    spark: SparkSession, data_dir: str, earlier_model: str = "previous"
) -> DataFrame:
    """List the keyword notes whose predicted label differs between an earlier model and the current one."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    warehouse = Warehouse(spark, data_dir)
    cleaner, previous_scorer, current_scorer = run_concurrently(
        spark,
        [
            warehouse.serving_cleaner,
            lambda: warehouse.scorer(earlier_model),
            warehouse.scorer,
        ],
    )
    cleaned_df = cleaner.clean(
        filter_by_keywords(repartition_to_cores(notes_df)), "text"
    )
    scored_df = current_scorer.score(
        previous_scorer.score(cleaned_df, "text", "previous_"), "text", "current_"
    )
    return scored_df.filter(
        F.col("previous_predicted_label") != F.col("current_predicted_label")
    ).select(
        "pt_id",
        "doc_id",
        "revision_date",
        "previous_margin",
        "current_margin",
        F.col("current_predicted_label").alias("current_label"),
    )


def revision_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions that change a document's predicted label, which daily runs do not re-evaluate."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    warehouse = Warehouse(spark, data_dir)
    classifier = warehouse.classifier()
    with scratch_scope() as scope:
        scored_df = classifier.classify(revised_versions(notes_df), "parsed_text")
        # Text is only needed to break ties between versions with the same date, so null it out elsewhere.
        tie_breaker = F.when(F.col("has_ties"), F.col("text")).alias("text")
        history_df = with_preceding_aggregates(
            ScratchTable(
                scored_df.select(
                    "doc_id", "revision_date", tie_breaker, "predicted_label"
                )
            ).rows,
            order=["revision_date", "text"],
            by=["doc_id"],
            totals={"n_before": F.lit(1)},
            latest={"previous": F.struct("revision_date", "predicted_label")},
        )
        changes_df = history_df.filter(
            F.col("predicted_label") != F.col("previous.predicted_label")
        ).select(
            "doc_id",
            (F.col("n_before") + 1).cast("int").alias("version"),
            "revision_date",
            F.col("previous.revision_date").alias("previous_revision_date"),
            "predicted_label",
        )
        return scope.keep(ScratchTable(changes_df)).rows


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per n-gram length if the model were trained on all clinical notes."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    warehouse = Warehouse(spark, data_dir)
    cleaned_df = TRAINING_CLEANER.clean(repartition_to_cores(notes_df))
    settings = warehouse.text_settings
    ngram_lengths_df = spark.range(1, settings.max_tokens + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("n_tokens")
    )
    sketch = F.hll_sketch_agg(F.col("term").cast("binary"), _SKETCH_BITS)
    return (
        compute_partial_frequencies(cleaned_df, settings)
        .unionByName(ngram_lengths_df, allowMissingColumns=True)
        .groupBy("n_tokens")
        .agg(
            F.zeroifnull(F.sum("total_count")).alias("n_occurrences"),
            F.hll_sketch_estimate(sketch).alias("approx_terms"),
        )
    )


def approx_unknown_terms(
    spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.0025
) -> DataFrame:
    """Find frequent out-of-vocabulary terms in keyword notes.

    Returns every such term in at least a fraction ``support`` of the notes, and none below ``support - error``.
    Uses lossy counting (Manku and Motwani, 2002): each batch drops terms that occur in at most a
    fraction ``error`` of its notes, so the long tail is never shuffled and counts are underestimated
    by at most that fraction of all notes. The bound is deterministic and holds for any partitioning.
    """
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    warehouse = Warehouse(spark, data_dir)
    keyword_notes_df = filter_by_keywords(repartition_to_cores(notes_df))
    cleaner, n_notes = run_concurrently(
        spark, [warehouse.serving_cleaner, keyword_notes_df.count]
    )
    return (
        compute_partial_frequencies(
            cleaner.clean(keyword_notes_df), warehouse.text_settings
        )
        .filter(F.col("df") > error * F.col("batch_size"))
        .groupBy("term")
        .agg(F.sum("df").alias("approx_notes"))
        .filter(F.col("approx_notes") >= (support - error) * n_notes)
        .join(warehouse.model_terms(), "term", "left_anti")
    )


def approx_daily_patients(
    spark: SparkSession, data_dir: str, window_days: int = 7
) -> DataFrame:
    """Estimate the number of distinct patients with keyword notes per day and over the trailing ``window_days``."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    daily_sketches_df = (
        filter_by_keywords(notes_df)
        .dropna(subset=["pt_id", "doc_date"])
        .groupBy(F.col("doc_date").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("pt_id", _SKETCH_BITS).alias("patients"),
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("doc_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("n"))).alias("n_notes"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("patients"))).alias(
                "approx_patients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "approx_patients_week"
            ),
        )
        .filter(F.col("n_notes").isNotNull())
    )


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    by: str = "department",
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate margin percentiles per group (department by default) to show where model confidence is low."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    warehouse = Warehouse(spark, data_dir)
    scored_df = warehouse.classifier().classify(
        filter_by_keywords(repartition_to_cores(notes_df))
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    summary_df = scored_df.groupBy(by).agg(
        F.count("*").alias("n_notes"),
        F.percentile_approx("margin", quantiles, _QUANTILE_ACCURACY).alias(
            "approx_margin"
        ),
        F.lit(list(percentiles)).alias("percentile"),
    )
    exploded_df = summary_df.select(
        by, "n_notes", F.inline(F.arrays_zip("percentile", "approx_margin"))
    )
    return exploded_df.select(by, "percentile", "n_notes", "approx_margin")


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

_SERVING_PREDICTIONS_SQL = f"""
SELECT text, parsed_text AS serve_text, predicted_label AS serve_label
FROM ({sql.SCORED_KEYWORD_ROWS})"""
CLEANING_SKEW_SQL = f"""
SELECT train_label, serve_label, count(text) AS n_notes,
       count(*) FILTER (parsed_text = serve_text) AS n_same_text
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(train_label, serve_label)
LEFT JOIN (SELECT *, predicted_label AS train_label
           FROM ({sql.score_with_model(sql.clean_for_training(_SERVING_PREDICTIONS_SQL))})) USING (train_label, serve_label)
GROUP BY ALL"""

DAILY_COVERAGE_SQL = f"""
WITH notes AS MATERIALIZED (FROM ({sql.SCORED_KEYWORD_ROWS}) WHERE doc_date IS NOT NULL),
wording AS (
    SELECT text_id, sum(term_count) AS total,
           sum(term_count) FILTER (
               term IN (SELECT term FROM model_terms WHERE model_name = 'current')) AS known
    FROM ({sql.count_terms("SELECT DISTINCT parsed_text FROM notes")}) GROUP BY text_id)
SELECT doc_date::DATE AS doc_day, count(*) AS n_notes, coalesce(sum(total), 0)::BIGINT AS n_terms,
       coalesce(sum(known), 0)::BIGINT AS n_known, n_known / nullif(n_terms, 0) AS coverage,
       count(*) - count(known) AS n_without_known, avg(predicted_label) AS positive_share
FROM notes LEFT JOIN wording ON text_id = md5(parsed_text) GROUP BY doc_day"""

_PREVIOUS_MODEL_SCORES_SQL = f"""
SELECT pt_id, doc_id, revision_date, parsed_text, margin AS previous_margin
FROM ({sql.score_with_model(sql.CLEANED_KEYWORD_ROWS, "previous")})"""
FLIPPED_LABELS_SQL = f"""
SELECT pt_id, doc_id, revision_date, previous_margin, margin AS current_margin,
       predicted_label AS current_label
FROM ({sql.score_with_model(_PREVIOUS_MODEL_SCORES_SQL)}) WHERE (previous_margin > 0) <> (margin > 0)"""

_VERSIONS = "SELECT DISTINCT doc_id, revision_date, text FROM clinical_notes WHERE doc_id IS NOT NULL"
REVISION_LABEL_CHANGES_SQL = f"""
SELECT doc_id, (row_number() OVER history)::INT AS version, revision_date,
       lag(revision_date) OVER history AS previous_revision_date, predicted_label
FROM ({sql.score_with_model(sql.cleaned_for_serving(_VERSIONS))})
WINDOW history AS (PARTITION BY doc_id ORDER BY revision_date NULLS FIRST, text NULLS FIRST)
QUALIFY predicted_label <> lag(predicted_label) OVER history"""
