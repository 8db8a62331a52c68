"""Shared helpers for the corpus operators: document keys, word extraction and skew-safe joins.

The joins salt each row using a column that varies within its join key. The small side is expanded to
exactly the (key, salt) pairs that occur, so a hot key is spread across all tasks and a rare key is not
replicated at all.

Rows with the same id and text have no column to salt on. They are deduplicated to one row with a
``copies`` count before any shuffle, and only the result is expanded again.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.sources.scratch import ScratchTable

# Words delimited by space, tab, line feed, vertical tab, form feed or carriage return.
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
# All non-alphanumeric ASCII characters, for use inside a regex character class.
ASCII_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
ALPHANUMERIC_WORD = f"[^{ASCII_SEPARATORS}]+"

_SALTS_PER_PARTITION = 4
_COPIES_AT_ONCE = 100_000
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer non-empty partitions than cores. Large tables are not shuffled.

    A file with a single row group puts all its rows in one partition however many splits Spark creates,
    so only non-empty partitions are counted. The check reads no columns.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) >= n_cores
        or df.select(F.spark_partition_id()).distinct().count() >= n_cores
    ):
        return df
    return df.repartition(n_cores)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a ``key`` column from ``doc_id`` and a text hash, to distinguish rows that share an id.

    The key is deterministic across task retries. Because it is a struct, it is a null-safe join key
    even when the id is null.
    """
    # Cast to the exact type the key has when read from a table, so a join and an aggregation can share a shuffle.
    return (
        F.struct("doc_id", F.xxhash64(text_or_empty()))
        .cast("struct<doc_id long, text_hash long>")
        .alias("key")
    )


def row_key() -> Column:
    """Build a ``key`` column like ``document_key`` that also distinguishes rows by all other columns."""
    other_cols_json = F.to_json(
        F.struct("*").dropFields("text"), _MICROSECOND_TIMESTAMP_OPTIONS
    )
    key = F.struct("doc_id", F.xxhash64(text_or_empty()), F.xxhash64(other_cols_json))
    return key.cast("struct<doc_id long, text_hash long, others_hash long>").alias(
        "key"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: on pure ASCII, ``lower`` gives the same result and is many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def extract_lowercase_words(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in the text after lowercasing its ASCII letters."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(pattern), 0)


def shingles(words: Column, length: int) -> Column:
    """Return the space-joined n-grams of ``length`` words. A shorter, non-empty array gives one shingle."""

    def build_ngram(word: Column, index: Column) -> Column:
        return F.concat(
            word,
            *(
                part
                for offset in range(1, length)
                for part in (F.lit(" "), words[index + offset])
            ),
        )

    n_words = F.size(words)
    ngrams = F.transform(F.slice(words, 1, n_words - length + 1), build_ngram)
    fallback = F.when(n_words > 0, F.array(F.array_join(words, " "))).otherwise(words)
    return F.when(n_words >= length, ngrams).otherwise(fallback)


def select_rows_by_key(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Select one row of ``docs`` per key in ``decisions`` and emit it ``repetitions`` times.

    ``decisions`` has ``(key, copies, repetitions)``, where ``copies`` is the number of rows with that
    key. Duplicates are resolved deterministically. The texts are shuffled at most once, and not at
    all if the keys are unique and ``decisions`` is small enough for Spark to broadcast.
    """
    decision_table = ScratchTable(
        decisions.select("key", "copies", "repetitions"), most_copies=F.max("copies")
    )
    max_copies = decision_table.totals["most_copies"] or 0
    # Nest the caller's columns in ``row`` so their names cannot collide with the ones used here.
    keyed = docs.select(key, F.struct("*").alias("row"))
    if max_copies > 1:
        tiebreaker = F.to_json(
            F.col("row").dropFields("text"), _MICROSECOND_TIMESTAMP_OPTIONS
        )
        keyed = keyed.groupBy("key").agg(F.min_by("row", tiebreaker).alias("row"))

    selected_keys = decision_table.rows.filter(F.col("repetitions") > 0).select(
        "key", F.col("repetitions").alias("copies")
    )
    selected_rows = keyed.join(selected_keys, "key")
    if max_copies > _COPIES_AT_ONCE:
        return explode_copies(selected_rows, spread_by="key").select("row.*")
    return selected_rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def explode_copies(df: DataFrame, spread_by: Column | str) -> DataFrame:
    """Replicate each row ``copies`` times, numbered from 1 in ``copy``. Large counts are split across tasks."""
    chunks = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies", F.lit(_COPIES_AT_ONCE)))
    )
    chunk_end = F.least("copies", F.col("copy") + _COPIES_AT_ONCE - 1)
    return chunks.repartition(spread_by, "copy").withColumn(
        "copy", F.explode(F.sequence("copy", chunk_end))
    )


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salts needed to spread one key roughly evenly across the shuffle partitions."""
    return _SALTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    df: DataFrame,
    by: str,
    spread_by: str,
    **totals: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add per-group aggregates to each row, like a window partitioned by ``by`` but salted to handle skew.

    Each total is ``(function, column)``, where the function can also merge its own partial results, as
    ``sum``, ``min`` and ``max`` can. ``by`` must not be null. ``df`` is scanned twice. The result
    is partitioned by ``by`` and the added column ``salt``.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), get_salt_count(df.sparkSession))
    )
    partials = salted.groupBy(by, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in totals.items())
    )
    final_aggs = (agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items())
    group_totals = partials.groupBy(by).agg(
        F.collect_list("salt").alias("salt"), *final_aggs
    )
    return salted.join(group_totals.withColumn("salt", F.explode("salt")), [by, "salt"])


def skew_safe_left_join(
    df: DataFrame, table: DataFrame, on: str, spread_by: str
) -> DataFrame:
    """Left join on a salted key to a lookup table with at most one row per key. ``df`` is scanned twice."""
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), get_salt_count(df.sparkSession))
    )
    salted_lookup = salted.select(on, "salt").distinct().join(table, on)
    return salted.join(salted_lookup, [on, "salt"], "left").drop("salt")
