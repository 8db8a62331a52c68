"""Build a prefix trie of conversation turns and measure the savings from training on each shared prefix once.

A node's id is a hash of its whole prefix, so equal prefixes are grouped in one aggregation without
shuffling text. Depths are split into fixed-height *bands*, and a node's ``path`` lists only the nodes
from its band's root down to itself.

Subtree totals are computed by propagating each node's values along that path. The band roots form their
own trie, shallower by a factor of the band height, whose totals are computed recursively. The band height
therefore bounds the copies of each node, and the number of rounds is logarithmic in the longest conversation.
"""

from __future__ import annotations

import argparse
import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.functions.arrays import with_pushdown_barrier
from notetriage.llm import ragged
from notetriage.llm.corpus import skew_safe_left_join, text_or_empty
from notetriage.operators.dictionaries import materialize_join_side
from notetriage.operators.ordering import with_position
from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.scratch import ScratchTable, scratch_scope

BAND_HEIGHT = 8

# Turn digests and node ids are SHA-256 hashes truncated to this many bytes.
_NODE_ID_BYTES = 16
ROOT_NODE_ID = bytes(_NODE_ID_BYTES)

_AGGREGATE_COLUMNS = ("n_leaves", "saved_tokens")
_DIGESTS_PER_BATCH = 10_000


def number_turns(turns: DataFrame) -> DataFrame:
    """Number ``(conv_id, turn, role, text)`` rows from depth 1 as ``(conv_id, depth, n_turns, digest, n_chars)``.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Text is shuffled only
    for tied turns, and numbering is distributed even within one conversation. A null role or text is
    treated as empty, and text is never truncated. Duplicate rows count as separate turns, and rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input gives an empty result.
    """
    turn_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"), "turn").alias(
        "place"
    )
    messages = turns.select(
        turn_key, text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    with scratch_scope() as scope:
        duplicate_keys = materialize_join_side(
            messages.groupBy("place").count().filter(F.col("count") > 1)
        )
        digests = messages.join(duplicate_keys, "place", "left").select(
            "place.*",
            F.when(F.col("count").isNotNull(), F.struct("role", "text")).alias(
                "wording"
            ),
            _hash_node_id(
                F.format_string("%d:", F.octet_length("role")),
                F.col("role"),
                F.col("text"),
            ).alias("digest"),
            F.length("text").cast("long").alias("n_chars"),
            F.monotonically_increasing_id().alias("serial"),
        )
        ranked = with_position(
            ScratchTable(digests).rows, ["turn", "wording", "serial"], by=["conv_id"]
        )
        depth = (F.col("position") + 1).alias("depth")
        n_turns = F.col("group_size").alias("n_turns")
        return scope.keep(
            ScratchTable(ranked.select("conv_id", depth, n_turns, "digest", "n_chars"))
        ).rows


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct conversation prefix, including the root at ``depth`` 0.

    A node's members are the conversations with that prefix: ``n_convs`` is their count and ``conv_id`` their
    minimum id. ``node`` and ``parent`` are node ids, ``parent_conv_id`` is the parent's minimum member id, and
    ``n_children`` counts direct children. Two columns are summed over the subtree, including the node itself:
    ``n_leaves``, and ``saved_tokens``, the character count of each node's last turn times ``n_convs - 1``.

    ``ends`` has ``(node, conv_id)`` rows that map each conversation to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(cls, turns: DataFrame, band_height: int = BAND_HEIGHT) -> PrefixTrie:
        """Build the trie from the output of ``number_turns``. ``band_height`` affects only the node ids.

        A conversation with no turns is given as one row of depth 0 and belongs only to the root. A null
        ``conv_id`` counts as a member but is ignored for the minimum. Empty input gives no nodes.
        """
        if band_height < 2:
            raise ConfigurationError("A band must be at least two turns high")
        with scratch_scope() as scope:
            staged = ScratchTable(
                turns.withColumn("conversation", F.struct("conv_id")),
                deepest=F.max("depth"),
            )
            steps = staged.rows.select(
                "conversation", "depth", "digest", "n_chars", "n_turns"
            )
            turn_paths, *upper = _build_paths(
                steps.filter(F.col("depth") > 0),
                staged.totals["deepest"] or 0,
                band_height,
            )
            root_columns = {
                "depth": F.lit(0),
                "n_chars": F.lit(0),
                "path": F.array(F.lit(ROOT_NODE_ID)),
            }
            visits = turn_paths.unionByName(
                steps.filter(F.col("depth") <= 1).withColumns(root_columns)
            )
            is_last = (F.col("depth") == F.col("n_turns")).alias("is_last")
            visits = ScratchTable(
                visits.select(
                    "conversation.conv_id", "path", "depth", "n_chars", is_last
                )
            )
            ends = visits.rows.filter(F.col("is_last")).select(
                _node_column(), "conv_id"
            )
            nodes = ScratchTable(_build_nodes(visits.rows, upper))
            scope.keep(visits)
            return cls(scope.keep(nodes).rows, ends)

    def report(self) -> DataFrame:
        """Return the nodes with ``node`` and ``parent`` dropped and ``ends_sha256`` added.

        ``ends_sha256`` hashes the sorted, comma-separated ids of the conversations that end at the node.
        Sorting and serialising the ids is distributed, however many there are. Only the hash, which
        cannot be parallelised, reads a node's chunks sequentially in a single task.
        """
        sorted_ends = (
            self.ends.dropna()
            .repartitionByRange("node", "conv_id")
            .sortWithinPartitions("node", "conv_id")
        )
        chunks = sorted_ends.mapInArrow(
            list_members, "node binary, conv_id long, members string"
        )
        by_node = chunks.repartition("node").sortWithinPartitions("node", "conv_id")
        digests = by_node.mapInArrow(hash_members, "node binary, ends_sha256 string")
        report_df = self.nodes.join(digests, "node", "left").drop("node", "parent")
        return report_df.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def _build_paths(steps: DataFrame, deepest: int, band_height: int) -> list[DataFrame]:
    """Add ``path`` to ``(conversation, depth, digest)`` rows, then recurse on bands. Return one DataFrame per level."""
    band = (F.expr(f"(depth - 1) div {band_height}") + 1).alias("band")
    step = F.struct("depth", *steps.drop("conversation", "depth").columns)
    bands = steps.groupBy("conversation", band).agg(
        F.sort_array(F.collect_list(step)).alias("steps")
    )
    digests, upper = F.col("steps.digest"), []
    if deepest > band_height:
        bands = ScratchTable(bands).rows
        chained_bands = bands.filter(
            (F.col("band") > 1) | (F.size("steps") == band_height)
        )
        band_steps = chained_bands.select(
            "conversation", "band", _hash_node_id(F.lit("band"), _joined(digests))
        )
        band_paths, *higher_levels = _build_paths(
            band_steps.toDF("conversation", "depth", "digest"),
            math.ceil(deepest / band_height),
            band_height,
        )
        upper = [ScratchTable(band_paths.drop("digest")).rows, *higher_levels]
        boundaries = upper[0].select(
            "conversation", "depth", _parent_column(), _node_column()
        )
        bands = bands.join(
            boundaries.toDF("conversation", "band", "top", "bottom"),
            ["conversation", "band"],
            "left",
        )
    band_root = F.coalesce("top", F.lit(ROOT_NODE_ID)) if upper else F.lit(ROOT_NODE_ID)

    def compute_node_id(_: Column, index: Column) -> Column:
        prefix_hash = _hash_node_id(band_root, _joined(F.slice(digests, 1, index + 1)))
        # The last node of a full band is the root of the next band, so its id comes from the level above.
        return (
            F.when(index == band_height - 1, F.col("bottom")).otherwise(prefix_hash)
            if upper
            else prefix_hash
        )

    with_ids = bands.withColumn(
        "names",
        with_pushdown_barrier(
            F.array_prepend(F.transform(digests, compute_node_id), band_root)
        ),
    )
    visits = with_ids.select(
        "conversation", "names", F.posexplode("steps").alias("at", "step")
    )
    return [
        visits.select(
            "conversation", "step.*", F.slice("names", 1, F.col("at") + 2).alias("path")
        ),
        *upper,
    ]


def _build_nodes(visits: DataFrame, upper: list[DataFrame]) -> DataFrame:
    member_stats = visits.groupBy("path", "depth", "n_chars").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.bool_and("is_last").alias("is_leaf"),
    )
    nodes = ScratchTable(
        member_stats.select("*", _node_column(), _parent_column())
    ).rows
    node_values = nodes.select(
        "path", F.col("is_leaf").cast("long"), (F.col("n_convs") - 1) * F.col("n_chars")
    )
    totals = _subtree_totals(node_values.toDF("path", *_AGGREGATE_COLUMNS), upper)
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    parents = nodes.select("node", "conv_id").toDF("parent", "parent_conv_id")
    enriched = (
        skew_safe_left_join(nodes, parents, "parent", spread_by="node")
        .join(totals, "node")
        .join(child_counts, "node", "left")
    )
    n_children = F.zeroifnull("n_children").alias("n_children")
    return enriched.select(
        "node",
        "parent",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        n_children,
        *_AGGREGATE_COLUMNS,
    )


def _subtree_totals(nodes: DataFrame, upper: list[DataFrame]) -> DataFrame:
    """Given each node's ``path`` and own values, return ``node`` and the sums of those values over its subtree."""
    sums = [F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS]
    if upper:
        band_totals = nodes.groupBy(F.col("path")[0].alias("node")).agg(*sums)
        band_roots = (
            upper[0]
            .select("path", _node_column())
            .distinct()
            .join(band_totals, "node")
            .drop("node")
        )
        root_totals = _subtree_totals(ScratchTable(band_roots).rows, upper[1:]).filter(
            F.col("node") != F.lit(ROOT_NODE_ID)
        )
        nodes = nodes.unionByName(
            nodes.select("path", _node_column()).join(root_totals, "node").drop("node")
        )
    # Band roots already include their descendants' totals, so skip position 0 unless it is the trie's root.
    exploded = nodes.select(
        F.posexplode("path").alias("at", "node"), *_AGGREGATE_COLUMNS
    )
    return (
        exploded.filter((F.col("at") > 0) | (F.col("node") == F.lit(ROOT_NODE_ID)))
        .groupBy("node")
        .agg(*sums)
    )


def _hash_node_id(*parts: Column) -> Column:
    payload = F.concat(*(part.cast("binary") for part in parts))
    return F.unhex(F.substring(F.sha2(payload, 256), 1, 2 * _NODE_ID_BYTES))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda acc, digest: F.concat(acc, digest))


def _node_column() -> Column:
    return F.element_at("path", -1).alias("node")


def _parent_column() -> Column:
    return F.try_element_at("path", F.lit(-2)).alias("parent")


def list_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce sorted ``(node, conv_id)`` rows to each node's first row per batch, with its ids joined as ``members``."""
    for batch in batches:
        group_starts = np.flatnonzero(
            ragged.run_start_mask(batch["node"].dictionary_encode().indices.to_numpy())
        )
        ids = ragged.to_list_array(
            batch["conv_id"].cast(pa.string()), np.append(group_starts, batch.num_rows)
        )
        yield batch.take(group_starts).append_column(
            "members", pc.binary_join(ids, ",")
        )


def hash_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one SHA-256 digest per node from the sorted output of ``list_members``."""

    def hash_chunks(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, members in chunks:
            hasher.update(f",{members}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["members"].to_pylist())
    )
    digests = (
        {"node": node, "ends_sha256": hash_chunks(chunks)}
        for node, chunks in groupby(rows, itemgetter(0))
    )
    while records := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(records)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Build the trie of the turns with which conversations begin."
    )
    parser.add_argument(
        "conversations", help="Parquet table with conv_id, turn, role and text"
    )
    parser.add_argument("output", help="folder for the new tables nodes and ends")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("prefix_trie")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    trie = PrefixTrie.of(number_turns(spark.read.parquet(args.conversations)))
    trie.nodes.write.parquet(f"{args.output}/nodes")
    trie.ends.write.parquet(f"{args.output}/ends")


if __name__ == "__main__":
    main()
