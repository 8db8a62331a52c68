"""Queries that evaluate the saved classifier against the labelled notes and reviewer verdicts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notetriage.functions.weights import round_for_ranking, probability, safe_divide
from notetriage.operators import evaluation
from notetriage.operators.ordering import with_position, with_preceding_aggregates
from notetriage.operators.sampling import filter_valid_labels
from notetriage.operators.scoring import Classifier, Scorer, score_with_models
from notetriage.operators.versions import reviewed_documents
from notetriage.operators.voters import DEFAULT_ITERATIONS, estimate_voter_accuracy
from notetriage.queries import shared_sql as sql
from notetriage.session import run_concurrently, repartition_to_cores
from notetriage.sources.schemas import (
    CLINICAL_NOTES_SCHEMA,
    LABELED_NOTES_SCHEMA,
    REVIEW_DECISIONS_SCHEMA,
    SAVED_MODELS_SCHEMA,
)
from notetriage.sources.scratch import ScratchTable
from notetriage.sources.warehouse import Warehouse


def score_labeled_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true label, margin and predicted label for each labelled note."""
    return _score_labeled_notes(spark, data_dir).select(
        "example_id", "label", "margin", "predicted_label"
    )


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model accuracy and the majority-class baseline on the labelled notes."""
    return evaluation.accuracy(_score_valid_examples(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled notes by true and predicted label."""
    return evaluation.confusion_matrix(_score_valid_examples(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus accuracy and macro and weighted averages."""
    return evaluation.classification_report(_score_valid_examples(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how precision, recall and the review workload change with the decision threshold."""
    return sweep_thresholds(_score_valid_examples(spark, data_dir))


def sweep_thresholds(
    scored_df: DataFrame, threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute the number of flagged notes, precision and recall at each probability threshold."""
    probabilities_df = scored_df.select(
        probability(F.col("margin")).alias("p"), (F.col("label") == 1).alias("treated")
    )
    threshold_aggs = [
        F.struct(
            F.lit(pct).alias("threshold_pct"),
            F.count_if(F.col("p") > pct / 100).alias("n_flagged"),
            F.count_if((F.col("p") > pct / 100) & F.col("treated")).alias(
                "n_true_positive"
            ),
        )
        for pct in threshold_pcts
    ]
    counts_df = probabilities_df.agg(
        F.count_if("treated").alias("n_treated"), F.array(*threshold_aggs).alias("all")
    )
    true_positives = F.col("n_true_positive")
    return counts_df.select("n_treated", F.inline("all")).select(
        "threshold_pct",
        "n_flagged",
        true_positives,
        (F.col("n_treated") - true_positives).alias("n_missed"),
        safe_divide(true_positives, F.col("n_flagged")).alias("precision"),
        safe_divide(true_positives, F.col("n_treated")).alias("recall"),
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed fraction of treated examples in ten bins."""
    return compute_calibration(_score_valid_examples(spark, data_dir))


def compute_calibration(scored_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate for each non-empty probability bin."""
    predicted_prob = probability(F.col("margin"))
    bin_index = F.least(F.floor(predicted_prob * n_bins), F.lit(n_bins - 1)).cast("int")
    return scored_df.groupBy(bin_index.alias("band")).agg(
        F.count("*").alias("n_examples"),
        F.avg(predicted_prob).alias("mean_probability"),
        F.avg("label").alias("treated_share"),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each saved model on the labelled notes."""
    examples_df = spark.read.schema(LABELED_NOTES_SCHEMA).parquet(
        f"{data_dir}/labeled_notes.parquet"
    )
    models_df = spark.read.schema(SAVED_MODELS_SCHEMA).parquet(
        f"{data_dir}/saved_models.parquet"
    )
    warehouse = Warehouse(spark, data_dir)
    model_names = list(warehouse.intercepts)
    scorers = run_concurrently(
        spark, [partial(Scorer, warehouse.model(name)) for name in model_names]
    )
    valid_df = filter_valid_labels(repartition_to_cores(examples_df))
    auc_df = compute_roc_auc(
        score_with_models(valid_df, dict(zip(model_names, scorers))), ["model_name"]
    )
    model_names_df = models_df.select("model_name")
    return model_names_df.join(auc_df, "model_name", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def compute_roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the fraction of (positive, negative) pairs ranked correctly, with ties as 0.5.

    Avoids a pairwise join: each distinct margin only needs the cumulative count of negatives below it.
    """
    margin_counts_df = scored_df.groupBy(
        *by, round_for_ranking(F.col("margin")).alias("level")
    ).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    cumulative_df = with_preceding_aggregates(
        margin_counts_df, ["level"], by, {"negatives_below": F.col("negatives")}
    )
    # Use decimal because pair counts overflow a 64-bit integer at a few billion examples.
    doubled_concordant_pairs = F.col("positives").cast("decimal(18, 0)") * (
        2 * F.col("negatives_below") + F.col("negatives")
    )
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    auc = F.try_divide(
        F.sum(doubled_concordant_pairs).cast("double"), 2.0 * n_positive * n_negative
    )
    return cumulative_df.groupBy(*by).agg(
        n_positive.alias("n_positive"), n_negative.alias("n_negative"), auc.alias("auc")
    )


def misclassified_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the misclassified labelled notes, ranked by confidence within each error type."""
    misclassified_df = _score_valid_examples(spark, data_dir).filter(
        F.col("predicted_label") != F.col("label")
    )
    error_type = F.when(F.col("label") == 0, "false_positive").otherwise(
        "false_negative"
    )
    errors_df = ScratchTable(misclassified_df.withColumn("error_type", error_type)).rows
    confidence_order = [round_for_ranking(F.abs("margin")).desc(), "example_id"]
    ranked_df = with_position(errors_df, confidence_order, by=["error_type"])
    return ranked_df.select(
        "example_id",
        "error_type",
        (F.col("position") + 1).alias("rank"),
        "margin",
        "parsed_text",
    )


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement between the classifier and reviewer verdicts per department."""
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    decisions_df = spark.read.schema(REVIEW_DECISIONS_SCHEMA).parquet(
        f"{data_dir}/review_decisions.parquet"
    )
    warehouse = Warehouse(spark, data_dir)
    reviewed_df = reviewed_documents(notes_df, decisions_df)
    scored_df = warehouse.classifier().classify(reviewed_df)
    model_positive = F.col("predicted_label") == 1
    reviewer_positive = F.col("verdict") == 1
    return scored_df.groupBy("department").agg(
        F.count("*").alias("n_documents"),
        F.count_if(model_positive & reviewer_positive).alias("n_both"),
        F.count_if(model_positive & ~reviewer_positive).alias("n_model_only"),
        F.count_if(~model_positive & reviewer_positive).alias("n_reviewer_only"),
        (F.count_if(model_positive == reviewer_positive) / F.count("*")).alias(
            "agreement"
        ),
    )


def reviewer_error_rates(
    spark: SparkSession, data_dir: str, n_iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Estimate the accuracy of each reviewer and of the classifier without ground-truth labels.

    A reviewer's vote on a document is their latest decision with a valid label. The classifier, reported
    with a null ``reviewer_id``, votes on the current version of each document that has a reviewer vote.
    """
    notes_df = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    decisions_df = spark.read.schema(REVIEW_DECISIONS_SCHEMA).parquet(
        f"{data_dir}/review_decisions.parquet"
    )
    valid_decisions_df = filter_valid_labels(decisions_df).filter(
        F.col("reviewer_id").isNotNull()
    )
    latest_label = F.max(F.struct("reviewed_at", "review_id", "label"))["label"]
    reviewer_votes_df = valid_decisions_df.groupBy("doc_id", "reviewer_id").agg(
        latest_label
    )
    scored_df = (
        Warehouse(spark, data_dir)
        .classifier()
        .classify(reviewed_documents(notes_df, valid_decisions_df))
    )
    votes_df = reviewer_votes_df.union(
        scored_df.select("doc_id", F.lit(None), "predicted_label")
    ).toDF("item", "voter", "vote")
    return estimate_voter_accuracy(votes_df, n_iterations).withColumnRenamed(
        "voter", "reviewer_id"
    )


def peer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inter-reviewer agreement, the baseline for model-reviewer agreement."""
    decisions_df = spark.read.schema(REVIEW_DECISIONS_SCHEMA).parquet(
        f"{data_dir}/review_decisions.parquet"
    )
    return compute_peer_agreement(filter_valid_labels(decisions_df))


def compute_peer_agreement(decisions_df: DataFrame) -> DataFrame:
    """Compute how often each reviewer's latest label for a document matches those of the other reviewers.

    Avoids a self-join by deriving the number of matches from per-document label counts.
    """
    label = F.col("label")
    latest_labels_df = (
        decisions_df.dropna(subset="reviewer_id")
        .groupBy("doc_id", "reviewer_id")
        .agg(
            F.max(F.struct("reviewed_at", "review_id", "label"))["label"].alias("label")
        )
    )
    # Window partitions stay small: after deduplication, a document has at most one row per reviewer.
    doc_window = Window.partitionBy("doc_id")
    n_reviewers = F.count("*").over(doc_window)
    n_positive = F.sum(label).over(doc_window)
    n_same_label = F.when(label == 1, n_positive).otherwise(n_reviewers - n_positive)
    peer_counts_df = latest_labels_df.withColumns(
        {"others": n_reviewers - 1, "alike": n_same_label - 1}
    )
    return peer_counts_df.groupBy("reviewer_id").agg(
        F.count("*").alias("n_documents"),
        F.sum("others").alias("n_comparisons"),
        F.try_divide(F.sum("alike"), F.sum("others")).alias("agreement"),
    )


def _score_labeled_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    examples_df = spark.read.schema(LABELED_NOTES_SCHEMA).parquet(
        f"{data_dir}/labeled_notes.parquet"
    )
    warehouse = Warehouse(spark, data_dir)
    classifier = Classifier.as_trained(warehouse.scorer())
    return classifier.classify(repartition_to_cores(examples_df), "parsed_text").drop(
        "pt_id", "text"
    )


def _score_valid_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_labels(_score_labeled_notes(spark, data_dir))


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

_SCORED_NOTES_SQL = sql.score_with_model(sql.CLEANED_EXAMPLES)
_VALID_EXAMPLES_SQL = f"(FROM ({_SCORED_NOTES_SQL}) WHERE label IN (0, 1))"

EXAMPLE_SCORES_SQL = (
    f"SELECT example_id, label, margin, predicted_label FROM ({_SCORED_NOTES_SQL})"
)

ACCURACY_SQL = f"""
SELECT count(*) AS n_examples, count(*) FILTER (label = predicted_label) AS n_correct,
       avg((label = predicted_label)::INT) AS accuracy,
       greatest(avg(label), avg(1 - label)) AS baseline_accuracy
FROM {_VALID_EXAMPLES_SQL}"""

CONFUSION_MATRIX_SQL = f"""
SELECT label, predicted_label, count(example_id) AS n_examples
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(label, predicted_label)
LEFT JOIN {_VALID_EXAMPLES_SQL} USING (label, predicted_label) GROUP BY ALL"""

CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS MATERIALIZED (
    SELECT class::VARCHAR AS row_name,
           coalesce(avg((label = class)::INT) FILTER (predicted_label = class), 0) AS "precision",
           coalesce(avg((predicted_label = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (label = class) AS support
    FROM (VALUES (0), (1)) AS labels(class) LEFT JOIN {_VALID_EXAMPLES_SQL} ON true GROUP BY class),
shares AS (SELECT *, coalesce(support / nullif(sum(support) OVER (), 0), 0) AS part FROM classes)
FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, sum(part * recall), sum(support)::BIGINT FROM shares
UNION ALL SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
          FROM shares
UNION ALL SELECT 'weighted avg', sum(part * "precision"), sum(part * recall), sum(part * f1),
                 sum(support)::BIGINT FROM shares"""

THRESHOLD_SWEEP_SQL = f"""
SELECT threshold_pct, count(*) FILTER (flagged) AS n_flagged,
       count(*) FILTER (flagged AND label = 1) AS n_true_positive,
       count(*) FILTER (NOT flagged AND label = 1) AS n_missed,
       coalesce(avg(label) FILTER (flagged), 0) AS "precision",
       coalesce(avg(flagged::INT) FILTER (label = 1), 0) AS recall
FROM (SELECT pct::INT AS threshold_pct, label, 1 / (1 + exp(-margin)) > pct / 100 AS flagged
      FROM range(5, 100, 5) AS thresholds(pct) LEFT JOIN {_VALID_EXAMPLES_SQL} ON true)
GROUP BY threshold_pct"""

CALIBRATION_SQL = f"""
SELECT least(floor(likelihood * 10), 9)::INT AS band, count(*) AS n_examples,
       avg(likelihood) AS mean_probability, avg(label) AS treated_share
FROM (SELECT label, 1 / (1 + exp(-margin)) AS likelihood FROM {_VALID_EXAMPLES_SQL}) GROUP BY band"""

ROC_AUC_SQL = f"""
WITH levels AS MATERIALIZED (
    SELECT model_name, label, round(margin, 9) AS level
    FROM ({sql.score_with_all_models(sql.CLEANED_EXAMPLES)})),
areas AS (
    SELECT model_name, avg((sign(treated.level - untreated.level) + 1) / 2) AS auc
    FROM levels AS treated JOIN levels AS untreated USING (model_name)
    WHERE treated.label = 1 AND untreated.label = 0 GROUP BY model_name)
SELECT model_name, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative, any_value(auc) AS auc
FROM saved_models LEFT JOIN levels USING (model_name) LEFT JOIN areas USING (model_name)
GROUP BY model_name"""

RANKED_ERRORS_SQL = f"""
SELECT example_id, if(label = 0, 'false_positive', 'false_negative') AS error_type,
       row_number() OVER (PARTITION BY label
                          ORDER BY round(abs(margin), 9) DESC, example_id) AS rank,
       margin, parsed_text
FROM {_VALID_EXAMPLES_SQL} WHERE label <> predicted_label"""

AGREEMENT_SQL = f"""
SELECT department, count(*) AS n_documents,
       count(*) FILTER (predicted_label + verdict = 2) AS n_both,
       count(*) FILTER (predicted_label > verdict) AS n_model_only,
       count(*) FILTER (predicted_label < verdict) AS n_reviewer_only,
       avg((predicted_label = verdict)::INT) AS agreement
FROM ({sql.score_with_model(sql.cleaned_for_serving(sql.REVIEWED_ROWS))}) GROUP BY department"""

PEER_AGREEMENT_SQL = """
WITH opinions AS (
    FROM review_decisions WHERE label IN (0, 1) AND reviewer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, reviewer_id
                               ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT own.reviewer_id, count(DISTINCT own.doc_id) AS n_documents, count(other.label) AS n_comparisons,
       avg((own.label = other.label)::INT) AS agreement
FROM opinions AS own
LEFT JOIN opinions AS other ON own.doc_id = other.doc_id AND own.reviewer_id <> other.reviewer_id
GROUP BY own.reviewer_id"""

_REVIEWER_VOTES_SQL = """
SELECT doc_id, reviewer_id, label FROM review_decisions WHERE reviewer_id IS NOT NULL AND label IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY doc_id, reviewer_id ORDER BY reviewed_at DESC, review_id DESC) = 1"""
_VOTED_DOCUMENTS_SQL = (
    f"FROM ({sql.CURRENT_VERSIONS}) SEMI JOIN ({_REVIEWER_VOTES_SQL}) USING (doc_id)"
)
VOTES_SQL = f"""
FROM ({_REVIEWER_VOTES_SQL})
UNION ALL SELECT doc_id, NULL, predicted_label FROM ({sql.score_with_model(sql.cleaned_for_serving(_VOTED_DOCUMENTS_SQL))})"""
