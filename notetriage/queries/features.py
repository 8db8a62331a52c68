"""Queries for n-grams, vocabularies, TF-IDF weights, class weights and training splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.operators import sampling, vocabulary
from notetriage.plans.maintenance import build_vocabulary
from notetriage.queries.shared_sql import CLEANED_EXAMPLES, count_terms
from notetriage.queries.text import clean_for_training
from notetriage.session import repartition_to_cores
from notetriage.sources.schemas import LABELED_NOTES_SCHEMA
from notetriage.sources.scratch import ScratchTable
from notetriage.sources.warehouse import Warehouse


def note_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the n-grams of one to five content tokens in each labelled note."""
    settings = Warehouse(spark, data_dir).text_settings
    return vocabulary.term_counts(
        clean_for_training(spark, data_dir).drop("label"), settings
    )


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full vocabulary of the labelled notes, with each term's index, document frequency and IDF."""
    terms_df = ScratchTable(
        _build_full_vocabulary(spark, data_dir).drop("total_count")
    ).rows
    return vocabulary.with_term_index(terms_df).select(
        "term", "term_index", "df", "idf"
    )


def pruned_vocabulary(
    spark: SparkSession, data_dir: str, min_df: int = 2, max_terms: int = 5_000
) -> DataFrame:
    """Build a vocabulary of the ``max_terms`` most frequent terms that occur in at least ``min_df`` notes."""
    pruned_df = ScratchTable(
        vocabulary.prune(_build_full_vocabulary(spark, data_dir), min_df, max_terms)
    ).rows
    return vocabulary.with_term_index(pruned_df).select(
        "term", "term_index", "total_count", "df", "idf"
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF vectors for the labelled notes, using a vocabulary fitted on them."""
    documents_table = ScratchTable(
        clean_for_training(spark, data_dir), n_documents=F.count("*")
    )
    settings = Warehouse(spark, data_dir).text_settings
    fitted_vocabulary = vocabulary.fit_vocabulary(
        documents_table.rows, settings, documents_table.totals["n_documents"]
    )
    term_counts_df = vocabulary.term_counts(documents_table.rows, settings)
    return vocabulary.compute_tfidf_weights(
        term_counts_df, fitted_vocabulary, "example_id"
    )


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.SPLIT_SEED
) -> DataFrame:
    """Randomly split the examples into 70% training and 30% test sets, reproducibly for a given seed."""
    examples_df = spark.read.schema(LABELED_NOTES_SCHEMA).parquet(
        f"{data_dir}/labeled_notes.parquet"
    )
    labels_df = sampling.filter_valid_labels(examples_df).select("example_id", "label")
    return sampling.with_train_test_split(labels_df, seed=seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that compensate for class imbalance."""
    examples_df = spark.read.schema(LABELED_NOTES_SCHEMA).parquet(
        f"{data_dir}/labeled_notes.parquet"
    )
    labels_df = sampling.filter_valid_labels(examples_df).select("example_id", "label")
    return sampling.compute_balanced_class_weights(labels_df)


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = sampling.N_FOLDS
) -> DataFrame:
    """Assign the examples to cross-validation folds, stratified by label."""
    examples_df = spark.read.schema(LABELED_NOTES_SCHEMA).parquet(
        f"{data_dir}/labeled_notes.parquet"
    )
    labels_df = sampling.filter_valid_labels(examples_df).select("example_id", "label")
    return sampling.with_folds(labels_df, n_folds)


def _build_full_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    examples_df = spark.read.schema(LABELED_NOTES_SCHEMA).parquet(
        f"{data_dir}/labeled_notes.parquet"
    )
    warehouse = Warehouse(spark, data_dir)
    return build_vocabulary(
        repartition_to_cores(examples_df), warehouse.text_settings
    ).terms


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

TERM_COUNTS_SQL = f"SELECT example_id, term, n_tokens, term_count FROM ({count_terms(CLEANED_EXAMPLES)})"

_N_DOCUMENTS = "(SELECT count(*) FROM labeled_notes)"
_TERMS = f"""
SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS df,
       ln((1 + {_N_DOCUMENTS}) / (1 + count(*))) + 1 AS idf
FROM ({TERM_COUNTS_SQL}) GROUP BY term"""

VOCABULARY_SQL = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df, idf FROM ({_TERMS})"""

PRUNED_VOCABULARY_SQL = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, total_count, df, idf
FROM (FROM ({_TERMS}) WHERE df >= 2 ORDER BY total_count DESC, term LIMIT 5000)"""

TFIDF_WEIGHTS_SQL = f"""
SELECT example_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY example_id)) AS weight
FROM (SELECT *, term_count
                * (ln((1 + {_N_DOCUMENTS}) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS raw
      FROM ({TERM_COUNTS_SQL}))"""

CLASS_WEIGHTS_SQL = """
SELECT label, count(*) AS n_examples,
       sum(count(*)) OVER () / (count(*) * count(*) OVER ()) AS weight
FROM labeled_notes WHERE label IN (0, 1) GROUP BY label"""

STRATIFIED_FOLDS_SQL = """
SELECT example_id, label,
       (5 * (row_number() OVER (PARTITION BY label ORDER BY example_id) - 1)
        // count(*) OVER (PARTITION BY label))::INT AS fold
FROM labeled_notes WHERE label IN (0, 1)"""
