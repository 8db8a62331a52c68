"""Detect and remove test set contamination in a training corpus, using only DataFrame functions.

The hashes of all test windows are broadcast, every corpus window is looked up map-side, and each hit
is verified word for word. Only the hits are shuffled.

Words are delimited by ASCII punctuation, spaces and control characters, and only A to Z are
lowercased. A *window* is an n-gram of ``window_words`` consecutive words from a test item; a
non-empty item with fewer words forms a single window.
"""

from __future__ import annotations

import argparse
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.llm.corpus import (
    ALPHANUMERIC_WORD,
    ASCII_SEPARATORS,
    document_key,
    explode_copies,
    extract_lowercase_words,
    ensure_parallelism,
    shingles,
    text_or_empty,
)
from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.scratch import ScratchTable

WINDOW_WORDS = 10

_ENTRY_OVERHEAD_BYTES = 64
# Word positions are 1-based, so 0 is free to use as a sentinel for the document-level row.
_WHOLE_DOCUMENT = 0

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# DuckDB reference implementation of ``benchmark_overlap``, used by the tests.
BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item, n, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM items WHERE n > 0
),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
ahead AS (
    SELECT doc_id, i, list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered
),
runs AS (
    SELECT doc_id, i, array_to_string(words[1:n], ' ') AS run
    FROM ahead JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)
),
hits AS (SELECT doc_id, item, unnest(range(i, i + n)) AS place FROM runs JOIN windows USING (run)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item)) AS found FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with ``benchmark``, and summarize the matched items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    overlap = find_contamination(ensure_parallelism(docs), benchmark)
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame,
    test_items: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Measure each document's overlap with the test items ``(item_id, text)``.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered
    by a matching window), ``spans`` (maximal ranges of those words, as 1-based ``first`` and ``last``
    positions), ``item_ids`` (as sorted strings) and ``key``.

    Null texts have no words. Items that share an id count as one, and an item with a null id produces
    hits but is omitted from ``item_ids``. Other columns are ignored. An empty corpus gives an empty
    result, and an empty test set gives no hits. Test sets larger than ``max_broadcast_bytes`` are
    broadcast in shards of about that size, with one corpus scan per shard.
    """
    entry_bytes = (
        F.octet_length(F.concat_ws("", "window", "item_id")) + _ENTRY_OVERHEAD_BYTES
    )
    windows = ScratchTable(
        _build_test_windows(test_items, window_words),
        size=F.sum(entry_bytes),
        lengths=F.collect_set("length"),
    )
    n_shards = max(1, math.ceil((windows.totals["size"] or 0) / max_broadcast_bytes))
    shard_id = F.pmod(F.xxhash64("window", "item_id"), n_shards)
    lengths = sorted(windows.totals["lengths"]) or [window_words]
    shard_results = [
        ScratchTable(
            _scan_documents(docs, windows.rows.filter(shard_id == shard), lengths)
        ).rows
        for shard in range(n_shards)
    ]
    windows.drop()
    overlap = (
        reduce(DataFrame.unionByName, shard_results)
        .groupBy("key")
        .agg(
            F.max("copies").alias("copies"),
            F.max("n_words").alias("n_words"),
            _collect_sorted_distinct("hit").alias("hit"),
            _collect_sorted_distinct("item_ids").alias("item_ids"),
        )
    )
    return explode_copies(overlap, spread_by="key").select(
        "key.doc_id",
        F.col("n_words").cast("long"),
        F.size("hit").cast("long").alias("n_hit"),
        _to_consecutive_ranges(F.col("hit")).alias("spans"),
        "item_ids",
        "key",
    )


def drop_contaminated(
    docs: DataFrame, test_items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain a window of any test item, preserving all columns."""
    contaminated_keys = (
        find_contamination(docs, test_items, window_words)
        .filter(F.col("n_hit") > 0)
        .select("key")
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def cut_contaminated_spans(
    docs: DataFrame, test_items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows. Nulls stay null.

    Removing a span can join the surrounding words into a new match, so modified texts are rescanned
    until no hits remain.
    """
    clean_dfs = []
    while True:
        contaminated = find_contamination(docs, test_items, window_words).filter(
            F.col("n_hit") > 0
        )
        spans = ScratchTable(
            contaminated.select("key", "spans").distinct(), texts=F.count("*")
        )
        if not spans.totals["texts"]:
            return reduce(DataFrame.union, clean_dfs, docs)
        keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
        clean_dfs.append(
            keyed_docs.join(spans.rows, "key", "left_anti").select("row.*")
        )
        updated_row = (
            F.col("row")
            .withField("text", _remove_spans(F.col("row.text")))
            .alias("row")
        )
        docs = ScratchTable(
            keyed_docs.join(spans.rows, "key").select(updated_row)
        ).rows.select("row.*")


def _remove_spans(text: Column) -> Column:
    # Segment 0 holds any leading separators, so segment n starts with word n.
    segments = F.concat(
        F.array(F.regexp_extract(text, f"^[{ASCII_SEPARATORS}]*", 0)),
        F.regexp_extract_all(
            text, F.lit(f"{ALPHANUMERIC_WORD}[{ASCII_SEPARATORS}]*"), 0
        ),
    )
    clean_segments = F.filter(
        segments,
        lambda _, n: ~F.exists("spans", lambda span: n.between(span.first, span.last)),
    )
    return F.array_join(clean_segments, "")


def _build_test_windows(test_items: DataFrame, window_words: int) -> DataFrame:
    tokenized = test_items.select(
        F.col("item_id").cast("string"),
        extract_lowercase_words(text_or_empty(), ALPHANUMERIC_WORD).alias("words"),
    )
    return tokenized.select(
        "item_id",
        F.least(F.size("words"), F.lit(window_words)).alias("length"),
        F.explode(shingles(F.col("words"), window_words)).alias("window"),
    ).distinct()


def _scan_documents(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return ``(key, copies, n_words, hit, item_ids)`` per distinct document, in a single pass over the texts."""
    words = F.col("words")
    first = F.col("first")
    length = F.col("length")
    is_document_row = (first == _WHOLE_DOCUMENT) & (length == lengths[0])
    candidate = F.slice(words, first, length)
    in_bounds = first.between(1, F.size(words) - length + 1)
    hashed_windows = windows.select(
        F.xxhash64(F.split("window", " ")).alias("hash"), "window", "item_id"
    )
    positions = (
        docs.select(
            document_key(),
            extract_lowercase_words(text_or_empty(), ALPHANUMERIC_WORD).alias("words"),
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(_WHOLE_DOCUMENT), F.size(words)))
        )
        .withColumn("length", F.explode(F.lit(lengths)))
    )
    is_hit = F.when(
        F.col("window").isNotNull(), F.array_join(candidate, " ") == F.col("window")
    )
    return (
        positions.join(
            F.broadcast(hashed_windows),
            F.when(in_bounds, F.xxhash64(candidate)) == F.col("hash"),
            "left",
        )
        .filter(is_document_row | is_hit)
        .select("key", F.size(words).alias("n_words"), first, length, "item_id")
        .groupBy("key")
        .agg(
            F.count_if(is_document_row).alias("copies"),
            F.max("n_words").alias("n_words"),
            _collect_sorted_distinct(
                F.when(~is_document_row, F.sequence(first, first + length - 1))
            ).alias("hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )


def _collect_sorted_distinct(arrays: Column | str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _to_consecutive_ranges(numbers: Column) -> Column:
    """Collapse a sorted array of distinct integers into ``(first, last)`` ranges of consecutive values."""
    starts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Remove passages of test sets from a corpus."
    )
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument(
        "items", help="Parquet table of test items, with item_id and text"
    )
    parser.add_argument("output", help="new folder for the clean documents")
    parser.add_argument(
        "--cut",
        action="store_true",
        help="cut the passages out instead of dropping documents",
    )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("decontamination")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    docs = ensure_parallelism(spark.read.parquet(args.documents))
    test_items = spark.read.parquet(args.items)
    clean_docs = (
        cut_contaminated_spans(docs, test_items)
        if args.cut
        else drop_contaminated(docs, test_items)
    )
    clean_docs.write.parquet(args.output)


if __name__ == "__main__":
    main()
