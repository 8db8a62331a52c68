"""Vocabularies and TF-IDF weights as DataFrames, so the full vocabulary never has to fit on one node."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notetriage.functions import tokens
from notetriage.functions.weights import smoothed_idf
from notetriage.kernels.ngrams import NgramOccurrences
from notetriage.operators.ordering import with_position
from notetriage.settings import TextSettings
from notetriage.sources.scratch import ScratchTable

# Largest max_terms for which a heap-based top-k is used. Larger limits use a global ranking.
_MAX_HEAP_SIZE = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """Term statistics for a corpus of ``n_documents`` documents. ``terms`` has at least ``(term, df, idf)``."""

    terms: DataFrame
    n_documents: int
    # Names of the loads already merged into this vocabulary.
    loads: tuple[str, ...] = ()


def term_counts(documents: DataFrame, settings: TextSettings) -> DataFrame:
    """Explode ``parsed_text`` into one row per distinct ``term``, with ``n_tokens`` and ``term_count``.

    Terms are counted within each row, so no shuffle is needed.
    """
    other_columns = [name for name in documents.columns if name != "parsed_text"]
    return documents.select(
        *other_columns, F.inline(tokens.count_terms(F.col("parsed_text"), settings))
    )


def compute_partial_frequencies(
    documents: DataFrame, settings: TextSettings
) -> DataFrame:
    """Pre-aggregate each term's ``total_count`` and ``df`` per Arrow batch of ``batch_size`` documents.

    Summing these by term gives the corpus frequencies from far fewer rows than one per
    (document, term) pair.
    """
    stop_words = settings.stop_words
    max_tokens = settings.max_tokens

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = NgramOccurrences(
                batch["tokens"], stop_words, max_tokens
            ).per_term()
            yield counts.append_column("batch_size", pa.repeat(len(batch), len(counts)))

    return documents.select(
        tokens.word_tokens(F.col("parsed_text")).alias("tokens")
    ).mapInArrow(
        count_batch_terms,
        "term string, n_tokens int, total_count long, df long, batch_size long",
    )


def fit_vocabulary(
    documents: DataFrame, settings: TextSettings, n_documents: int
) -> Vocabulary:
    """Fit a vocabulary of all terms in ``parsed_text``, including each term's ``total_count``."""
    by_term = compute_partial_frequencies(documents, settings).groupBy("term")
    frequencies = by_term.agg(
        F.sum("total_count").alias("total_count"), F.sum("df").alias("df")
    )
    return _with_idf(frequencies, n_documents)


def merge_vocabularies(existing: Vocabulary, incoming: Vocabulary) -> Vocabulary:
    """Merge the vocabularies of two corpora. ``old_df`` is each term's document frequency in ``existing``."""
    existing_terms = existing.terms.select("term", F.col("df").alias("old_df"), "df")
    incoming_terms = incoming.terms.select("term", F.lit(0).alias("old_df"), "df")
    frequencies = (
        existing_terms.unionByName(incoming_terms)
        .groupBy("term")
        .agg(F.sum("old_df").alias("old_df"), F.sum("df").alias("df"))
    )
    merged = _with_idf(frequencies, existing.n_documents + incoming.n_documents)
    return replace(merged, loads=existing.loads + incoming.loads)


def prune(
    terms_table: DataFrame, min_df: int = 1, max_terms: int | None = None
) -> DataFrame:
    """Drop terms below ``min_df``, then keep the ``max_terms`` most frequent, breaking ties by code point."""
    frequent_terms = terms_table.filter(F.col("df") >= min_df)
    most_frequent_first = [F.desc("total_count"), "term"]
    if max_terms is None:
        return frequent_terms
    if max_terms <= _MAX_HEAP_SIZE:
        return frequent_terms.orderBy(*most_frequent_first).limit(max_terms)
    ranked = with_position(frequent_terms, most_frequent_first)
    return ranked.filter(F.col("position") < max_terms).select(*frequent_terms.columns)


def with_term_index(terms_table: DataFrame) -> DataFrame:
    """Add ``term_index``, a contiguous zero-based index of the terms in code point order."""
    ranked = with_position(terms_table, ["term"])
    return ranked.select(*terms_table.columns, F.col("position").alias("term_index"))


def compute_tfidf_weights(
    counts: DataFrame, vocabulary: Vocabulary, key: str
) -> DataFrame:
    """Return ``(key, term, weight)``, L2-normalized per document over its in-vocabulary terms."""
    idf = ScratchTable(vocabulary.terms.select("term", "idf")).rows
    tfidf = F.col("term_count") * F.col("idf")
    l2_norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(key)))
    return counts.join(idf, "term").select(
        key, "term", (tfidf / l2_norm).alias("weight")
    )


def _with_idf(frequencies: DataFrame, n_documents: int) -> Vocabulary:
    idf = smoothed_idf(F.col("df"), n_documents)
    return Vocabulary(frequencies.withColumn("idf", idf), n_documents)
