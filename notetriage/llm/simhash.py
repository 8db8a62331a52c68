"""Near-duplicate detection using 64-bit SimHash fingerprints.

Neighbours are found by multi-index hashing (Norouzi, Punjani and Fleet, 2012). Fingerprints within
a small Hamming distance are within an even smaller distance in at least one segment. Each segment
therefore has an index of the distinct fingerprints, which is probed with a small Hamming ball, and
candidates are verified against the full distance. The pairs are then grouped into connected components.
"""

from __future__ import annotations

import argparse
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from notetriage.errors import ConfigurationError
from notetriage.llm import ragged
from notetriage.llm.corpus import (
    document_key,
    explode_copies,
    skew_safe_left_join,
    ensure_parallelism,
    select_rows_by_key,
    text_or_empty,
    with_group_totals,
)
from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.scratch import ScratchTable

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Two 32-bit segments keep buckets small up to tens of billions of fingerprints.
_SEGMENT_BITS = 32
_SEGMENT_MASKS = ((1 << _SEGMENT_BITS) - 1, -1 << _SEGMENT_BITS)
_MAX_SUPPORTED_DISTANCE = 3
_MAX_BROADCAST_BUCKETS = 1_000_000

# This seed makes shingle hashes match Spark's built-in ``xxhash64``.
_SEED = 42
_HASHES_PER_CHUNK = 1 << 16


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return find_near_duplicates(ensure_parallelism(docs_df)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents transitively connected by fingerprints within ``max_distance`` bits (0 to 3).

    Returns one row per input row with ``doc_id``, ``fingerprint`` (a long), ``component_id`` (the
    smallest id in the group), ``representative`` (true for the group's canonical id and text) and ``key``.
    Null text or text without words has fingerprint 0 and is matched like any other. Rows that share an
    id are grouped independently by their text. ``component_id`` is null only if every id in the group is
    null. Other columns are ignored, and empty input produces an empty result.
    """
    result_df = explode_copies(
        _group_near_duplicates(docs_df, shingle_words, max_distance), spread_by="key"
    )
    return result_df.select(
        "key.doc_id", "fingerprint", "component_id", "representative", "key"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` group, with all its columns."""
    groups_df = _group_near_duplicates(docs_df, shingle_words, max_distance)
    return select_rows_by_key(
        docs_df,
        document_key(),
        groups_df.withColumn("repetitions", F.col("representative").cast("int")),
    )


def _group_near_duplicates(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(key, copies, fingerprint, component_id, representative)`` per distinct id and text."""
    counts_df = (
        compute_fingerprints(docs_df, shingle_words)
        .groupBy("key", "fingerprint")
        .agg(F.count("*").alias("copies"))
    )
    fingerprints_df = ScratchTable(counts_df).rows
    pairs_df = find_close_pairs(
        ScratchTable(fingerprints_df.select("fingerprint").distinct()).rows,
        max_distance,
    )
    components_df = connected_components(pairs_df).toDF("fingerprint", "component")
    members_df = skew_safe_left_join(
        fingerprints_df, components_df, "fingerprint", spread_by="key"
    ).select(
        F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key").alias("member"),
        "copies",
        "fingerprint",
        F.coalesce("component", "fingerprint").alias("component"),
    )
    with_leader_df = with_group_totals(
        ScratchTable(members_df).rows,
        "component",
        spread_by="member",
        leader=(F.min, "member"),
    )
    return with_leader_df.select(
        "member.key",
        "copies",
        "fingerprint",
        F.col("leader.key.doc_id").alias("component_id"),
        (F.col("member") == F.col("leader")).alias("representative"),
    )


def compute_fingerprints(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(key, fingerprint)``, where a bit is 1 if it is set in the XXH64 of over half the shingles.

    Text is split on ASCII whitespace, with A to Z lowercased. Text shorter than a shingle forms one shingle.
    """
    texts_df = docs_df.select(
        document_key(), text_or_empty().cast("binary").alias("text")
    )
    schema = texts_df.select("key").schema.add("fingerprint", LongType())
    return texts_df.mapInArrow(
        partial(fingerprint_rows, shingle_words=shingle_words), schema
    )


def find_close_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = 512,
) -> DataFrame:
    """Return all pairs of the distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    A bucket with more than ``max_bucket_size`` fingerprints is never scanned. It is joined on the full
    fingerprint instead, and each probe into it enumerates a Hamming ball of the remaining distance in the
    other segment. This finds the same pairs with bounded work per fingerprint.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ConfigurationError(
            f"The bit distance must lie between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    # Pigeonhole principle: if both segments exceeded their radius, the total would exceed max_distance.
    radii = [max_distance // 2, (max_distance - 1) // 2]
    lookups = [
        F.struct(
            F.lit(segment).alias("segment"),
            F.lit(mask).alias("mask"),
            F.lit(flip).cast("long").alias("flip"),
        )
        for segment, (mask, radius) in enumerate(zip(_SEGMENT_MASKS, radii))
        for flip in (_hamming_ball(radius) << segment * _SEGMENT_BITS).tolist()
    ]
    fingerprint = F.col("fingerprint")
    flipped = fingerprint.bitwiseXOR(F.col("flip"))
    probes_df = (
        fingerprints_df.select(fingerprint, F.inline(F.array(*lookups)))
        .withColumn("bucket", flipped.bitwiseAND(F.col("mask")))
        .filter(F.col("bucket") <= fingerprint.bitwiseAND(F.col("mask")))
    )
    is_own_bucket = F.col("flip") == 0
    probes_df = probes_df.join(
        _find_oversized_buckets(probes_df.filter(is_own_bucket), max_bucket_size),
        ["segment", "bucket"],
        "left",
    )

    index_df = probes_df.filter(is_own_bucket).select(
        "segment",
        F.when(F.col("crowded"), fingerprint).otherwise(F.col("bucket")).alias("slot"),
        fingerprint.alias("neighbour"),
    )
    # A probe flips at most one bit in its own segment; the remaining distance applies to the other segment.
    remaining_flips = (
        F.when(F.col("crowded").isNull(), F.lit(_hamming_ball(0)))
        .when(is_own_bucket, F.lit(_hamming_ball(max_distance)))
        .otherwise(F.lit(_hamming_ball(max_distance - 1)))
    )
    other_segment_flip = F.when(
        F.col("segment") == 0, F.shiftleft("further", _SEGMENT_BITS)
    ).otherwise(F.col("further"))
    probe_keys_df = probes_df.withColumn("further", F.explode(remaining_flips)).select(
        "segment",
        F.when(F.col("crowded"), flipped.bitwiseXOR(other_segment_flip))
        .otherwise(F.col("bucket"))
        .alias("slot"),
        is_own_bucket.alias("mutual"),
        fingerprint,
    )
    differing_bits = fingerprint.bitwiseXOR(F.col("neighbour"))
    matches_first_segment = (
        F.bit_count(differing_bits.bitwiseAND(_SEGMENT_MASKS[0])) <= radii[0]
    )
    is_canonical_pair = (~F.col("mutual") | (F.col("neighbour") < fingerprint)) & (
        (F.col("segment") == 0) | ~matches_first_segment
    )
    candidates_df = probe_keys_df.join(index_df, ["segment", "slot"])
    return candidates_df.filter(
        is_canonical_pair & (F.bit_count(differing_bits) <= max_distance)
    ).select(fingerprint, "neighbour")


def _find_oversized_buckets(entries_df: DataFrame, max_bucket_size: int) -> DataFrame:
    buckets_df = entries_df.groupBy("segment", "bucket").agg(
        (F.count("*") > max_bucket_size).alias("crowded")
    )
    oversized = ScratchTable(buckets_df.filter(F.col("crowded")), buckets=F.count("*"))
    return (
        F.broadcast(oversized.rows)
        if oversized.totals["buckets"] <= _MAX_BROADCAST_BUCKETS
        else oversized.rows
    )


def _hamming_ball(radius: int) -> np.ndarray:
    """Return every segment-width value with at most ``radius`` bits set."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_SEGMENT_BITS), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def fingerprint_rows(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Replace the binary ``text`` column with its ``fingerprint``."""
    for batch in ragged.split_batches(batches):
        hashes = [
            _hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        lengths = np.array(list(map(len, hashes)))
        chunks = ragged.slice_by_size(lengths, _HASHES_PER_CHUNK)
        fingerprints = np.concatenate(
            [
                _majority_bits(np.concatenate(hashes[chunk]), lengths[chunk])
                for chunk in chunks
            ]
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    # bytes.lower() and bytes.split() are ASCII-only: the letters A to Z and the six whitespace characters.
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )


def _majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return, for each consecutive group of hashes, the bits that are set in over half of them."""
    majorities = np.zeros(len(lengths), np.int64)
    non_empty = np.flatnonzero(lengths)
    group_starts = ragged.lengths_to_offsets(lengths)[non_empty]
    signed_hashes = hashes.view(np.int64)
    for bit in range(64):
        set_counts = np.add.reduceat(signed_hashes >> bit & 1, group_starts)
        majorities[non_empty] |= (2 * set_counts > lengths[non_empty]).astype(
            np.int64
        ) << bit
    return majorities


def connected_components(
    edges_df: DataFrame, slice_edges: int = 1 << 20, max_broadcast_roots: int = 100_000
) -> DataFrame:
    """Return ``(node, component)`` for an undirected graph given as an edge list of two long columns.

    Each component is labelled with one of its nodes. Every iteration contracts each slice of the edges
    into stars, and only the roots of stars that share a node form the next, smaller graph. A slice emits
    each node once regardless of its degree, so no task receives all the edges of a high-degree node.
    Finally, component labels are propagated back from each level to the previous one.
    """
    connects_stars = F.col("root") != F.col("component")
    metrics = {"nodes": F.count_if("chosen"), "edges_left": F.count_if(connects_stars)}
    levels = [
        ScratchTable(_build_local_stars(edges_df, slice_edges, seed=0), **metrics)
    ]
    while n_slices := math.ceil(levels[-1].totals["edges_left"] / slice_edges):
        edges_df = (
            levels[-1]
            .rows.filter(connects_stars)
            .select("root", "component")
            .coalesce(n_slices)
        )
        levels.append(
            ScratchTable(
                _build_local_stars(edges_df, slice_edges, seed=len(levels)).coalesce(
                    n_slices
                ),
                **metrics,
            )
        )

    members_df = _get_membership(levels[-1])
    n_members = levels[-1].totals["nodes"]
    for level in reversed(levels[:-1]):
        mapping_df = members_df.toDF("component", "merged")
        if n_members <= max_broadcast_roots:
            joined_df = _get_membership(level).join(
                F.broadcast(mapping_df), "component", "left"
            )
        else:
            joined_df = skew_safe_left_join(
                _get_membership(level),
                ScratchTable(mapping_df).rows,
                "component",
                spread_by="node",
            )
        members_df = joined_df.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
        n_members = level.totals["nodes"]
    return members_df


def _build_local_stars(edges_df: DataFrame, slice_edges: int, seed: int) -> DataFrame:
    """Return each node's ``root`` in each slice. One root per node is ``chosen`` as its ``component``."""
    stars_df = edges_df.mapInArrow(
        partial(star_rows, slice_edges=slice_edges, seed=seed), "node long, root long"
    )
    node_window = Window.partitionBy("node").orderBy(
        F.xxhash64("root", F.lit(seed)), "root"
    )
    return stars_df.withColumns(
        {
            "component": F.first("root").over(node_window),
            "chosen": F.row_number().over(node_window) == 1,
        }
    )


def _get_membership(level: ScratchTable) -> DataFrame:
    return level.rows.filter(F.col("chosen")).select("node", "component")


def star_rows(
    batches: Iterable[pa.RecordBatch], slice_edges: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(node, root)`` per slice of edges, where ``root`` labels the node's component in that slice."""
    edge_buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, slice_edges):
            edge_buffer.append(
                np.stack(
                    [
                        endpoints.to_numpy()
                        for endpoints in batch.slice(start, slice_edges).columns
                    ]
                )
            )
            n_buffered += edge_buffer[-1].shape[1]
            if n_buffered >= slice_edges:
                yield _contract_edges(np.hstack(edge_buffer), seed)
                edge_buffer, n_buffered = [], 0
    if edge_buffer:
        yield _contract_edges(np.hstack(edge_buffer), seed)


def _contract_edges(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    # Choose roots by minimum hash rather than id, so no node numbering makes a long path converge slowly.
    node_hashes = (edges.view(np.uint64) + np.uint64(seed)) * ragged.GOLDEN_RATIO_64
    node_hashes = (node_hashes ^ node_hashes >> np.uint64(32)) * ragged.GOLDEN_RATIO_64
    _, first_indices, (left, right) = np.unique(
        node_hashes, return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Keep one document of each group of near copies."
    )
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument("output", help="new folder for the documents that stay")
    parser.add_argument(
        "--max-distance",
        type=int,
        default=MAX_DISTANCE,
        help="most differing bits of a link",
    )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("simhash")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    docs_df = ensure_parallelism(spark.read.parquet(args.documents))
    drop_near_duplicates(docs_df, max_distance=args.max_distance).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
