"""Streaming jobs that classify incoming notes. The model is loaded up front, so a missing model fails fast."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notetriage.operators import patients, selection
from notetriage.operators.sampling import filter_valid_labels
from notetriage.operators.scoring import Classifier
from notetriage.session import repartition_to_cores
from notetriage.sources.incremental import AppendTable, KeyedTable
from notetriage.sources.scratch import ScratchTable
from notetriage.streaming.runtime import StreamJob

# A review decision matches a prediction only if it is made within this interval after the note's arrival.
FEEDBACK_WINDOW = timedelta(hours=168)


def build_classify_notes_job(
    notes: DataFrame, registry: DataFrame, classifier: Classifier, folder: str
) -> StreamJob:
    """Build a job that classifies recently revised, unregistered notes that match a keyword.

    Predictions are appended to the review table with the arrival date as their ``batch_date``.
    """
    schema = (
        "batch_date date, pt_id long, doc_id long, revision_date timestamp_ntz, "
        "text string, predicted_label int"
    )
    table = AppendTable(notes.sparkSession, f"{folder}/review", schema)

    def classify_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        batch_df = ScratchTable(batch_df).rows
        new_notes = selection.filter_unregistered(
            batch_df, selection.prefilter_by_load_keys(registry, batch_df, "doc_id")
        )
        table.append(batch_id, classifier.classify(repartition_to_cores(new_notes)))

    dated_notes = notes.select(
        F.col("loaded_at").cast("date").alias("batch_date"),
        "pt_id",
        "doc_id",
        "revision_date",
        "text",
    )
    recent_notes = selection.filter_by_keywords(
        selection.filter_recently_revised(dated_notes, F.col("batch_date"))
    )
    return StreamJob(recent_notes, classify_batch, folder, table.read)


def build_patient_status_job(
    notes: DataFrame, classifier: Classifier, folder: str
) -> StreamJob:
    """Build a job that upserts note counts and the prior-treatment flag for the patients in each micro-batch."""
    schema = "pt_id long, n_notes long, n_positive long, prior_rt int, first_positive_date timestamp_ntz"
    table = KeyedTable(notes.sparkSession, f"{folder}/patients", schema, ["pt_id"])

    def upsert_status(batch_df: DataFrame, batch_id: int) -> None:
        status_updates = ScratchTable(
            patients.aggregate_patient_status(
                classifier.classify(repartition_to_cores(batch_df))
            )
        ).rows
        table.upsert(status_updates, patients.combine_status, commit=batch_id)

    stream = selection.filter_by_keywords(notes.dropna(subset="pt_id")).select(
        "pt_id", "doc_date", "text"
    )
    return StreamJob(stream, upsert_status, folder, table.read)


def build_review_feedback_job(
    notes: DataFrame, decisions: DataFrame, classifier: Classifier, folder: str
) -> StreamJob:
    """Build a job that joins each validly labeled decision to its document's predictions from the preceding week.

    Either side can arrive first, with unbounded delay, so no rows can ever be evicted. Both sides are
    stored as narrow tables rather than as stream-stream join state: a table has no size limit, and a
    batch join can split a skewed ``doc_id``.
    """
    spark = notes.sparkSession
    predictions_table = AppendTable(
        spark,
        f"{folder}/predictions",
        "doc_id long, revision_date timestamp_ntz, loaded_at timestamp_ntz, predicted_label int",
    )
    decisions_table = AppendTable(
        spark,
        f"{folder}/decisions",
        "doc_id long, review_id long, reviewed_at timestamp_ntz, label int",
    )
    pairs_table = AppendTable(
        spark,
        f"{folder}/pairs",
        "doc_id long, revision_date timestamp_ntz, review_id long, "
        "predicted_label int, label int, agrees boolean",
    )

    def join_feedback(batch_df: DataFrame, batch_id: int) -> None:
        is_note = F.col("review_id").isNull()
        predictions_table.append(
            batch_id,
            classifier.classify(repartition_to_cores(batch_df).filter(is_note)),
        )
        decisions_table.append(batch_id, batch_df.filter(~is_note))
        new_predictions, new_decisions = (
            table.read(lambda commit_id: commit_id == batch_id)
            for table in (predictions_table, decisions_table)
        )
        new_pairs = _pairs(
            new_predictions,
            _filter_to_feedback_window(
                decisions_table.read(), "reviewed_at", new_predictions, "loaded_at"
            ),
        )
        if batch_id:
            earlier_predictions = _filter_to_feedback_window(
                predictions_table.read(lambda commit_id: commit_id < batch_id),
                "loaded_at",
                new_decisions,
                "reviewed_at",
            )
            new_pairs = new_pairs.unionByName(
                _pairs(earlier_predictions, new_decisions)
            )
        pairs_table.append(batch_id, new_pairs)

    combined_stream = (
        selection.filter_by_keywords(notes.dropna(subset="doc_id"))
        .select("doc_id", "revision_date", "loaded_at", "text")
        .unionByName(
            filter_valid_labels(decisions).drop("reviewer_id"), allowMissingColumns=True
        )
    )
    return StreamJob(combined_stream, join_feedback, folder, pairs_table.read)


def _filter_to_feedback_window(
    history_df: DataFrame,
    history_time_col: str,
    batch_df: DataFrame,
    batch_time_col: str,
) -> DataFrame:
    """Filter ``history_df`` to the time range that ``batch_df`` can match, so that the scan can skip files."""
    bounds = batch_df.agg(
        F.min(batch_time_col).cast("string"), F.max(batch_time_col).cast("string")
    ).first()
    min_time, max_time = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    return history_df.filter(
        F.col(history_time_col).between(
            min_time - FEEDBACK_WINDOW, max_time + FEEDBACK_WINDOW
        )
    )


def _pairs(predictions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join predictions to the decisions made within the feedback window, and flag whether they agree.

    The week is part of the join key to limit fan-out for documents with a long history.
    """
    loaded_at = F.col("loaded_at")
    reviewed_at = F.col("reviewed_at")
    window_end = loaded_at + FEEDBACK_WINDOW
    predictions_by_week = predictions.withColumn(
        "week", F.explode(F.sequence(_week_index(loaded_at), _week_index(window_end)))
    )
    candidate_pairs = predictions_by_week.join(
        decisions.withColumn("week", _week_index(reviewed_at)), ["doc_id", "week"]
    )
    pairs_in_window = candidate_pairs.filter(reviewed_at.between(loaded_at, window_end))
    return pairs_in_window.withColumn(
        "agrees", F.col("predicted_label") == F.col("label")
    )


def _week_index(timestamp: Column) -> Column:
    return F.floor(F.unix_date(timestamp.cast("date")) / 7)
