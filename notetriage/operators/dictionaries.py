"""Broadcast and join strategies for applying a dictionary to notes, selected by dictionary size.

A small dictionary is broadcast, so the notes are never shuffled. A large one stays distributed and is
joined to the words or terms of each distinct text. If its entries cannot be matched with a join, it is
broadcast in chunks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notetriage.sources.scratch import ScratchTable

# Maximum number of words to broadcast. This takes roughly 100 MB in each Python worker.
MAX_BROADCAST_WORDS = 100_000
# Maximum number of model terms to broadcast. They are copied several times in the driver's JVM and Python processes.
MAX_BROADCAST_TERMS = 250_000
# Maximum number of document ids, each with a date or a label, to broadcast.
MAX_BROADCAST_KEYS = 2_000_000
# Maximum number of ids with version dates to broadcast. Each key takes about 200 bytes in the driver's hash table.
MAX_BROADCAST_VERSIONS = 100_000


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    # A single task stops at the limit. With many tasks, each would shuffle up to that many rows.
    collected = df.coalesce(1).limit(max_rows + 1).toArrow()
    return collected.combine_chunks() if collected.num_rows <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has at most ``max_rows`` rows."""
    collected = collect_if_small(df, max_rows)
    return (
        df
        if collected is None
        else F.broadcast(df.sparkSession.createDataFrame(collected, df.schema))
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the notes, as Spark underestimates it from its compressed size."""
    return df.hint("merge")


def materialize_join_side(keys: DataFrame) -> DataFrame:
    """Materialise a narrow join side and broadcast it if it is small, to avoid shuffling the note text."""
    materialized = ScratchTable(keys, n_keys=F.count("*"))
    return (
        F.broadcast(materialized.rows)
        if materialized.totals["n_keys"] <= MAX_BROADCAST_KEYS
        else materialized.rows
    )


def as_mapping(pairs: pa.Table) -> dict:
    """Convert a two-column Arrow table to a dict keyed by the first column."""
    keys, values = pairs.columns
    return dict(zip(keys.to_pylist(), values.to_pylist()))


def compute_per_distinct_text(
    notes: DataFrame, text_col: str, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add columns that depend only on a note's text, computing them once per distinct text.

    ``compute`` receives ``(digest, text)`` and returns at most one row per digest. The digest is the
    join key because, unlike a generated row number, it is stable across task retries. Both sides of the
    final join are plain scans, which lets AQE split partitions skewed by a heavily duplicated text.
    """
    keyed = ScratchTable(
        notes.withColumn("_digest", F.unhex(F.sha2(text_col, 256)))
    ).rows
    texts = keyed.select(
        F.col("_digest").alias("digest"), F.col(text_col).alias("text")
    ).distinct()
    results = ScratchTable(compute(texts).withColumnRenamed("digest", "_digest")).rows
    return keyed.join(results, "_digest", "left").drop("_digest")


def scan_in_chunks(
    df: DataFrame,
    n_chunks: int,
    prepare: Callable[[pa.Table], object],
    scan: Callable[[Broadcast], DataFrame],
) -> DataFrame:
    """Hash distinct rows into chunks, run ``scan`` on a broadcast of each prepared chunk, and union the results.

    Each result is materialised before the next chunk is collected, so no node holds more than one chunk at a time.
    """
    results = []
    chunk_id = F.pmod(F.xxhash64(*df.columns), n_chunks)
    for i in range(n_chunks):
        broadcast_chunk = df.sparkSession.sparkContext.broadcast(
            prepare(df.filter(chunk_id == i).toArrow())
        )
        try:
            results.append(ScratchTable(scan(broadcast_chunk)).rows)
        finally:
            broadcast_chunk.destroy()
    return reduce(DataFrame.union, results)
