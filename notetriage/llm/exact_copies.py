"""Exact text deduplication using content-defined chunking.

Texts are split into content-defined chunks. The distinct chunks are shuffled once to detect digest
collisions, and colliding chunks are given different variant numbers. A text's *recipe* is the ordered
list of its collision-free ``(digest, variant)`` identifiers. Two texts are identical if and only if
their recipes are equal, so later stages only process about 16 bytes per chunk.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType

from notetriage.llm import ragged
from notetriage.llm.corpus import (
    document_key,
    explode_copies,
    ensure_parallelism,
    select_rows_by_key,
    text_or_empty,
    with_group_totals,
)
from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.scratch import ScratchTable

MEAN_CHUNK_BYTES = 2048

_MAX_BROADCAST_BYTES = 32 << 20

_HASH_WINDOW_BYTES = 16
_MAX_CHUNK_SIZE_FACTOR = 8

# DuckDB reference implementation of ``exact_copies``, used by the tests.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report which document is kept from its group of exact duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    duplicate_groups = find_exact_duplicates(ensure_parallelism(docs))
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def find_exact_duplicates(
    docs: DataFrame, mean_chunk_bytes: int = MEAN_CHUNK_BYTES, digest_bits: int = 64
) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``,
    ``recipe`` and ``key``. Texts are compared without normalization, and a null text equals an empty one.
    Exactly one row per group is kept, even if that row is duplicated. A null id is kept only if the
    group has no non-null id. Other columns are ignored, and an empty input gives an empty result.
    The groups do not depend on the chunk size or digest width.
    """
    rows = explode_copies(
        _with_duplicate_groups(
            build_chunk_recipes(docs, mean_chunk_bytes, digest_bits)
        ),
        spread_by="key",
    )
    is_kept = F.col("stays") & (F.col("copy") == 1)
    return rows.select(
        "key.doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
        "recipe",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    decisions = _with_duplicate_groups(build_chunk_recipes(docs)).withColumn(
        "repetitions", F.col("stays").cast("int")
    )
    return select_rows_by_key(docs, document_key(), decisions)


def _with_duplicate_groups(recipes: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` per recipe, and a ``stays`` flag marking the document to keep."""
    materialized = ScratchTable(recipes).rows
    grouped = with_group_totals(
        materialized,
        "recipe",
        spread_by="key",
        keep_id=(F.max, "key.doc_id"),
        group_size=(F.sum, "copies"),
    )
    return grouped.withColumn("stays", F.col("key.doc_id").eqNullSafe(F.col("keep_id")))


def build_chunk_recipes(
    docs: DataFrame, mean_chunk_bytes: int = MEAN_CHUNK_BYTES, digest_bits: int = 64
) -> DataFrame:
    """Return ``(key, text_sha256, copies, recipe)`` for each distinct pair of id and text."""
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    collisions = _find_digest_collisions(
        _split_into_chunks(texts.select("text"), mean_chunk_bytes, digest_bits)
    )
    chunks = _split_into_chunks(
        texts.withColumn("text_sha256", F.sha2("text", 256)),
        mean_chunk_bytes,
        digest_bits,
    )
    variant = F.coalesce(F.array_position(F.col("rivals"), F.col("chunk")), F.lit(0))
    recipe_entry = F.struct(
        "position",
        F.struct("digest", variant.cast("int").alias("variant")).alias("identifier"),
    )
    return (
        chunks.join(collisions, "digest", "left")
        .select("key", "text_sha256", recipe_entry.alias("step"))
        .groupBy("key", "text_sha256")
        .agg(
            F.count_if(F.col("step.position") == 0).alias("copies"),
            F.sort_array(F.collect_set("step"))["identifier"].alias("recipe"),
        )
    )


def _split_into_chunks(
    texts: DataFrame, mean_bytes: int, digest_bits: int
) -> DataFrame:
    schema = (
        texts.drop("text")
        .schema.add("position", IntegerType())
        .add("chunk", BinaryType())
    )
    chunks = texts.mapInArrow(partial(chunk_rows, mean_bytes=mean_bytes), schema)
    return chunks.withColumn(
        "digest", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - digest_bits)
    )


def _find_digest_collisions(chunks: DataFrame) -> DataFrame:
    """Return the digests shared by multiple distinct chunks, with those chunks sorted in ``rivals``.

    With 64-bit digests, expect a few dozen collisions in 100 TB of text.
    """
    chunks_by_digest = chunks.groupBy("digest").agg(
        F.sort_array(F.collect_set("chunk")).alias("rivals")
    )
    row_bytes = F.aggregate(
        "rivals", F.lit(0).cast("long"), lambda acc, chunk: acc + F.length(chunk) + 16
    )
    collisions = ScratchTable(
        chunks_by_digest.filter(F.size("rivals") > 1), size=F.sum(row_bytes)
    )
    can_broadcast = (collisions.totals["size"] or 0) <= _MAX_BROADCAST_BYTES
    return F.broadcast(collisions.rows) if can_broadcast else collisions.rows


def chunk_rows(
    batches: Iterable[pa.RecordBatch], mean_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``position`` and ``chunk``, one row per chunk. An empty text yields one chunk."""
    for batch in ragged.split_batches(batches):
        data, offsets = ragged.to_flat_bytes(batch["text"])
        starts, counts = find_chunk_starts(data, offsets, mean_bytes)
        rows = batch.drop_columns("text").take(
            np.repeat(np.arange(batch.num_rows), counts)
        )
        rows = rows.append_column(
            "position", pa.array(ragged.concat_ranges(0, counts), pa.int32())
        )
        yield rows.append_column(
            "chunk", ragged.to_binary_array(data, np.append(starts, len(data)))
        )


def find_chunk_starts(
    data: np.ndarray, offsets: np.ndarray, mean_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of every chunk in ``data`` and the number of chunks per text."""
    candidates = _find_boundary_candidates(data, mean_bytes)
    row_ids = np.searchsorted(offsets, candidates, side="right") - 1
    candidates = candidates[candidates - offsets[row_ids] >= _HASH_WINDOW_BYTES]
    boundaries = np.sort(np.concatenate([offsets[:-1], candidates]))
    # Text that repeats a short pattern has either very dense boundaries or none, so bound the chunk size.
    has_min_gap = np.diff(boundaries, prepend=0) >= mean_bytes // _MAX_CHUNK_SIZE_FACTOR
    boundaries = boundaries[has_min_gap | np.isin(boundaries, offsets)]
    max_chunk_bytes = mean_bytes * _MAX_CHUNK_SIZE_FACTOR
    chunks_per_segment = np.maximum(
        -(-np.diff(boundaries, append=len(data)) // max_chunk_bytes), 1
    )
    starts = (
        np.repeat(boundaries, chunks_per_segment)
        + ragged.concat_ranges(0, chunks_per_segment) * max_chunk_bytes
    )
    n_inner_boundaries = np.searchsorted(starts, offsets[1:]) - np.searchsorted(
        starts, offsets[:-1], side="right"
    )
    return starts, np.maximum(n_inner_boundaries, 0) + 1


def _find_boundary_candidates(data: np.ndarray, mean_bytes: int) -> np.ndarray:
    """Return offsets where the hash of the preceding bytes is below a threshold, about one per ``mean_bytes``."""
    windows = ragged.sliding_uint64(data)
    candidates = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - _HASH_WINDOW_BYTES, ragged.MAX_BATCH_BYTES):
        end = min(start + ragged.MAX_BATCH_BYTES, len(data) - _HASH_WINDOW_BYTES)
        hashes = (
            windows[start:end] * ragged.GOLDEN_RATIO_64 >> np.uint64(7)
            ^ windows[start + 8 : end + 8]
        ) * ragged.GOLDEN_RATIO_64
        candidates.append(
            np.flatnonzero(hashes <= np.uint64((2**64 - 1) // mean_bytes))
            + start
            + _HASH_WINDOW_BYTES
        )
    return np.concatenate(candidates)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Keep one document of each identical text."
    )
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument("output", help="new folder for the documents that stay")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("exact_copies")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    docs = ensure_parallelism(spark.read.parquet(args.documents))
    drop_exact_duplicates(docs).write.parquet(args.output)


if __name__ == "__main__":
    main()
