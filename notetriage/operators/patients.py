"""Patient-level aggregation of scored notes. A placeholder patient ID can heavily skew the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notetriage.operators.ordering import with_preceding_aggregates
from notetriage.sources.scratch import ScratchTable


def summarize_prior_treatment(scored_df: DataFrame) -> DataFrame:
    """Return, per patient, whether any note indicates prior treatment and the earliest note that does."""
    is_positive = F.col("predicted_label") == 1
    documents_df = (
        scored_df.filter(F.col("pt_id").isNotNull())
        .groupBy("pt_id", "doc_id")
        .agg(
            F.max("predicted_label").alias("predicted_label"),
            F.min(F.when(is_positive, F.col("doc_date"))).alias("doc_date"),
        )
    )
    nulls_last_key = F.struct(
        F.isnull("doc_date"), "doc_date", F.isnull("doc_id"), "doc_id"
    )
    first_positive = F.min(F.when(is_positive, nulls_last_key))
    return documents_df.groupBy("pt_id").agg(
        F.max("predicted_label").alias("prior_rt"),
        F.count("doc_id").alias("n_documents"),
        F.count(F.when(is_positive, F.col("doc_id"))).alias("n_positive_documents"),
        first_positive["doc_date"].alias("evidence_date"),
        first_positive["doc_id"].alias("evidence_doc_id"),
    )


def with_earlier_evidence(scored_df: DataFrame) -> DataFrame:
    """Return each dated note with the count and latest date of the patient's earlier positive notes.

    Every note adds a query row to the patient's timeline. A positive note also adds an evidence row,
    which sorts after all query rows with the same timestamp so that only strictly earlier notes count.
    """
    columns = ["pt_id", "doc_id", "doc_date", "predicted_label"]
    is_evidence = F.col("is_evidence")
    timeline_df = ScratchTable(
        scored_df.dropna(subset=["pt_id", "doc_date"])
        .select(
            *columns,
            F.explode(F.sequence(F.lit(0), "predicted_label")).alias("is_evidence"),
        )
        .withColumn("entry", F.monotonically_increasing_id())
    ).rows
    aggregated_df = with_preceding_aggregates(
        timeline_df,
        order=["doc_date", "is_evidence", "entry"],
        by=["pt_id"],
        totals={"n_earlier_positive": is_evidence},
        latest={"last_positive_date": F.when(is_evidence == 1, F.col("doc_date"))},
    )
    return aggregated_df.filter(is_evidence == 0).drop("is_evidence", "entry")


def aggregate_patient_status(scored_df: DataFrame) -> DataFrame:
    """Aggregate the given notes into one status row per patient."""
    label = F.col("predicted_label")
    return combine_status(
        scored_df.filter(F.col("pt_id").isNotNull()).select(
            "pt_id",
            F.lit(1).alias("n_notes"),
            label.alias("n_positive"),
            F.when(label == 1, F.col("doc_date")).alias("first_positive_date"),
        )
    )


def combine_status(partial: DataFrame) -> DataFrame:
    """Merge partial status rows into one per patient. The result is independent of row order."""
    return partial.groupBy("pt_id").agg(
        F.sum("n_notes").alias("n_notes"),
        F.sum("n_positive").alias("n_positive"),
        (F.sum("n_positive") > 0).cast("int").alias("prior_rt"),
        F.min("first_positive_date").alias("first_positive_date"),
    )
