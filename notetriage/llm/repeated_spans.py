"""Exact substring deduplication across documents, using a sharded suffix array.

A *window* is the ``min_length`` bytes starting at a position, and its *anchor* is its minimizer: the
minimum hash of its n-grams. Equal windows have equal anchors, so the suffix array can be partitioned by
anchor into independent *shards*. Documents are hash-partitioned once into *blocks* of bounded size.

1. Blocks emit their anchors, and shards return those that occur in multiple documents. A suffix
   with any other anchor cannot match another document, so it is excluded from the array.
2. Blocks send the deduplicated text fragments (*pieces*) for those anchors, each with the earliest
   document that contains it. A hot anchor, with too many windows for one task, is partitioned by window.
3. Each shard ranks its difference-cover sample and sorts its suffixes one bucket at a time.
   Adjacent suffixes that share ``min_length`` bytes are equal windows, compared byte by byte.
4. Blocks receive the windows that also occur in an earlier document and remove them.

Hashes only determine where a suffix is sorted, never whether it matches, so the result is exact.
When there are very many blocks and shards, their messages go through a two-stage relay shuffle.
"""

from __future__ import annotations

import argparse
import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from notetriage.errors import ConfigurationError
from notetriage.llm import ragged
from notetriage.llm.corpus import explode_copies, text_or_empty
from notetriage.llm.routes import DirectRouter, RelayRouter
from notetriage.session import SESSION_DEFAULTS

_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_BYTES = pa.list_(pa.int8())
_ROUTING_FIELDS = [("shard", pa.int32()), ("block", pa.int32())]

# Each row batches the data exchanged between one block and one shard, as parallel lists.
ANCHOR_LOADS_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("anchors", _INTS), ("loads", _INTS)]
)
SHARED_ANCHORS_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("anchors", _INTS), ("crowded", pa.list_(pa.bool_()))]
)
PIECES_SCHEMA = pa.schema(
    [
        *_ROUTING_FIELDS,
        ("first_piece", pa.int32()),
        ("windows", _BYTES),
        ("first_docs", _LONGS),
        ("content", pa.binary()),
        ("uses", pa.binary()),
    ]
)
FINDINGS_SCHEMA = pa.schema(
    [("block", pa.int32()), ("pieces", _INTS), ("masks", _LONGS), ("uses", pa.binary())]
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("copies", pa.int64()),
        ("n_bytes", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("kept", pa.binary()),
    ]
)

# One occurrence of a piece in its block. Piece -1 means an earlier document in the block also contains it.
_PIECE_USE_DTYPE = np.dtype([("start", "<i4"), ("piece", "<i4"), ("windows", "i1")])
# The duplicate windows of a piece are reported in a single 64-bit mask.
_MAX_WINDOWS = 64
_CACHED_WINDOWS = 1 << 15
_PIECES_PER_CHUNK = 1 << 16
# Pieces are the largest shuffle, and Spark's shuffle compression does little for short text fragments.
_RAW_DEFLATE_WBITS = -zlib.MAX_WBITS
_MAX_DOC_ID = np.iinfo(np.int64).max
# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 32
# Above this shard count, a block has under 512 bytes of text per shard, too little to compress.
MAX_DIRECT_SHARDS = 1 << 13

# Every residue modulo 32 is the difference of two of these seven values.
COVER_PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_WORD_BYTES = 8
_SAMPLES_PER_BUCKET = 64


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated spans of 50+ bytes, and a digest of the remaining text."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_spans(docs_df).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_spans(
    docs_df: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 << 20,
    bucket_size: int = 1 << 16,
    crowded_load: int = 1 << 19,
    max_direct_shards: int = MAX_DIRECT_SHARDS,
) -> DataFrame:
    """Remove every ``min_length``-byte window that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges,
    as byte offsets ``start`` and exclusive ``end``) and ``kept``, the remaining UTF-8 bytes. A span may
    end inside a multi-byte character. Matches never cross document boundaries.

    Null text is treated as empty. Rows with equal ids are not deduplicated against each other, and null
    ids sort last. Other columns are ignored, and empty input produces an empty result.

    The last four arguments limit the work per task and never change the result. In order, they bound the
    bytes per block, the suffixes sorted at once, the windows of one anchor sent to a single shard, and
    the shards that a block may address without relays.
    """
    if min_length < 8:
        raise ConfigurationError("A repeated span must be at least 8 bytes long")
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    row_sizes_df = texts_df.groupBy(F.xxhash64("doc_id", "text")).agg(
        F.count("*").alias("copies"),
        (F.max(F.length("text")).cast("long") + _ROW_BYTES).alias("bytes"),
    )
    duplicate_bytes = (F.col("copies") - 1) * F.col("bytes")
    total_bytes, has_duplicate_skew = row_sizes_df.agg(
        F.zeroifnull(F.sum(F.col("copies") * F.col("bytes"))),
        F.max(duplicate_bytes) > block_bytes,
    ).first()
    # Duplicate rows hash to the same block. Pre-aggregating them is only worth a shuffle if they would overflow it.
    if has_duplicate_skew:
        texts_df = texts_df.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    else:
        texts_df = texts_df.withColumn("copies", F.lit(1).cast("long"))
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    use_relays = n_blocks > max_direct_shards
    search = RepeatSearch(
        min_length, n_blocks, crowded_load, bucket_size, not use_relays
    )
    blocks = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), n_blocks).cast("int")
    ).groupBy("block")
    result_df = _run_search(
        blocks,
        search,
        partial(RelayRouter, n_addresses=n_blocks) if use_relays else DirectRouter,
    )
    if has_duplicate_skew:
        result_df = explode_copies(
            result_df, spread_by=F.xxhash64("doc_id", "n_bytes", "kept")
        )
    return result_df.select("doc_id", "n_bytes", "spans", "kept")


def _run_search(
    blocks: GroupedData,
    search: RepeatSearch,
    make_router: Callable[..., DirectRouter | RelayRouter],
) -> DataFrame:
    """Chain the search stages and the four exchanges between them. All stages reuse one shuffle of the text."""
    load_router = make_router(ANCHOR_LOADS_SCHEMA, "shard")
    shared_router = make_router(SHARED_ANCHORS_SCHEMA, "block")
    piece_router = make_router(PIECES_SCHEMA, "shard")
    match_router = make_router(FINDINGS_SCHEMA, "block")

    def list_anchors(key, docs):
        return load_router.send(search.list_anchors(docs), key[0].as_py())

    def find_shared_anchors(key, messages):
        return shared_router.send(
            search.find_shared(load_router.receive(messages)), key[0].as_py()
        )

    def extract_pieces(key, docs, messages):
        return piece_router.send(
            search.cut_pieces(docs, shared_router.receive(messages)), key[0].as_py()
        )

    def find_repeats(key, messages):
        return match_router.send(
            search.find_repeats(piece_router.receive(messages)), key[0].as_py()
        )

    def remove_repeats(docs, messages):
        return search.cut_repeats(docs, match_router.receive(messages))

    anchor_loads_df = blocks.applyInArrow(list_anchors, load_router.sent_as)
    shared_anchors_df = load_router.deliver(anchor_loads_df).applyInArrow(
        find_shared_anchors, shared_router.sent_as
    )
    pieces_df = blocks.cogroup(shared_router.deliver(shared_anchors_df)).applyInArrow(
        extract_pieces, piece_router.sent_as
    )
    matches_df = piece_router.deliver(pieces_df).applyInArrow(
        find_repeats, match_router.sent_as
    )
    return blocks.cogroup(match_router.deliver(matches_df)).applyInArrow(
        remove_repeats, from_arrow_schema(RESULT_SCHEMA)
    )


class _DocumentBlock:
    """The documents of one block, concatenated in a deterministic order so offsets match across passes."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.copies = docs["copies"]
        self.ages = pc.fill_null(docs["doc_id"], _MAX_DOC_ID).to_numpy()
        self.data, self.offsets = ragged.to_flat_bytes(docs["text"])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


@dataclass(frozen=True)
class RepeatSearch:
    """The executor-side stages of the search. Each processes one block or one shard."""

    length: int
    shards: int
    crowded_load: int
    bucket_size: int
    # Whether to compress the pieces for each shard. Relays compress whole payloads instead.
    deflates: bool = True

    def list_anchors(self, docs: pa.Table) -> pa.Table:
        """List a block's distinct anchors, each with its window count, or 0 if only one document has it."""
        block = _DocumentBlock(docs)
        starts, window_counts, anchors = self._anchored_runs(block)
        order, distinct_anchors, offsets = ragged.group_by_key(anchors)
        doc_indices = block.document_at(starts)[order]
        in_multiple_docs = doc_indices[offsets[:-1]] != doc_indices[offsets[1:] - 1]
        loads = (
            np.diff(ragged.lengths_to_offsets(window_counts[order])[offsets])
            * in_multiple_docs
        )
        _, shards, row_offsets = ragged.group_by_key(distinct_anchors >> 32)
        list_columns = [
            ragged.to_list_array(items.astype(np.int32), row_offsets)
            for items in (distinct_anchors, loads)
        ]
        return pa.table(
            [shards, np.full(len(shards), block.number), *list_columns],
            schema=ANCHOR_LOADS_SCHEMA,
        )

    def find_shared(self, anchor_loads: pa.Table) -> pa.Table:
        """Return, per block, the anchors in this shard that occur in more than one document."""
        anchors, lengths = ragged.flat_items(anchor_loads["anchors"])
        loads, _ = ragged.flat_items(anchor_loads["loads"])
        _, anchor_indices, block_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        is_shared = (loads > 0) | (block_counts[anchor_indices] > 1)
        is_hot = (
            np.bincount(anchor_indices, np.maximum(loads, self.length))[anchor_indices]
            > self.crowded_load
        )
        row_offsets = ragged.lengths_to_offsets(is_shared)[
            ragged.lengths_to_offsets(lengths)
        ]
        list_columns = [
            ragged.to_list_array(items[is_shared], row_offsets)
            for items in (anchors, is_hot)
        ]
        return pa.table(
            [anchor_loads["shard"], anchor_loads["block"], *list_columns],
            schema=SHARED_ANCHORS_SCHEMA,
        ).filter(np.diff(row_offsets) > 0)

    def cut_pieces(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract a block's distinct pieces for its shared anchors, plus a metadata row of their positions."""
        if not shared_anchors.num_rows:
            return PIECES_SCHEMA.empty_table()
        block = _DocumentBlock(docs)
        starts, window_counts, anchors = self._anchored_runs(block)
        low_bits, lengths = ragged.flat_items(shared_anchors["anchors"])
        shared_keys = np.repeat(
            shared_anchors["shard"].to_numpy().astype(np.int64), lengths
        ) << 32 | low_bits.view(np.uint32)
        match_indices = (
            pc.index_in(pa.array(anchors), pa.array(shared_keys))
            .fill_null(-1)
            .to_numpy()
        )
        starts, window_counts, anchors = (
            values[match_indices >= 0] for values in (starts, window_counts, anchors)
        )
        is_hot = ragged.flat_items(shared_anchors["crowded"])[0][
            match_indices[match_indices >= 0]
        ]

        max_windows = np.where(is_hot, 1, _MAX_WINDOWS)
        piece_counts = -(-window_counts // max_windows)
        piece_tables = []
        use_buffers = []
        next_piece_id = 0
        for chunk in ragged.slice_by_size(piece_counts, _PIECES_PER_CHUNK):
            run = np.repeat(np.arange(chunk.start, chunk.stop), piece_counts[chunk])
            offset_in_run = (
                ragged.concat_ranges(0, piece_counts[chunk]) * max_windows[run]
            )
            uses = np.zeros(len(run), _PIECE_USE_DTYPE)
            uses["start"], uses["windows"] = starts[run] + offset_in_run, np.minimum(
                window_counts[run] - offset_in_run, max_windows[run]
            )
            piece_table = self._parcel(
                block,
                uses,
                np.where(is_hot[run], -1, anchors[run] >> 32),
                next_piece_id,
            )
            next_piece_id += len(pc.list_flatten(piece_table["windows"]))
            piece_tables.append(piece_table)
            use_buffers.append(uses.tobytes())
        metadata_row = {
            "shard": block.number % self.shards,
            "block": block.number,
            "uses": b"".join(use_buffers),
        }
        return pa.concat_tables(
            [*piece_tables, pa.Table.from_pylist([metadata_row], PIECES_SCHEMA)]
        )

    def find_repeats(self, piece_rows: pa.Table) -> pa.Table:
        """Flag the windows in a shard's pieces that occur in an earlier document. Metadata rows pass through."""
        metadata_rows = piece_rows.filter(pc.is_valid(piece_rows["uses"]))
        nulls = pa.nulls(metadata_rows.num_rows)
        metadata_rows = pa.table(
            [metadata_rows["block"], nulls, nulls, metadata_rows["uses"]],
            schema=FINDINGS_SCHEMA,
        )
        piece_rows = piece_rows.filter(pc.is_null(piece_rows["uses"]))
        if not piece_rows.num_rows:
            return metadata_rows
        window_counts, pieces_per_row = ragged.flat_items(piece_rows["windows"])
        window_counts = window_counts.astype(np.int64)
        first_docs, _ = ragged.flat_items(piece_rows["first_docs"])
        content = self._unpacked(piece_rows["content"])
        pieces = ragged.to_binary_array(
            content, ragged.lengths_to_offsets(window_counts + self.length - 1)
        ).dictionary_encode()
        piece_indices = pieces.indices.to_numpy()
        piece_doc_ids = np.full(len(pieces.dictionary), _MAX_DOC_ID)
        np.minimum.at(piece_doc_ids, piece_indices, first_docs)
        min_doc_ids, window_offsets = self._earliest_documents(
            pieces.dictionary, piece_doc_ids
        )

        is_repeated = min_doc_ids[
            ragged.concat_ranges(window_offsets[piece_indices], window_counts)
        ] < np.repeat(first_docs, window_counts)
        masks = np.bitwise_or.reduceat(
            is_repeated << ragged.concat_ranges(0, window_counts),
            ragged.lengths_to_offsets(window_counts)[:-1],
        )
        piece_ids = ragged.concat_ranges(
            piece_rows["first_piece"].to_numpy(), pieces_per_row
        ).astype(np.int32)
        row_offsets = ragged.lengths_to_offsets(masks != 0)[
            ragged.lengths_to_offsets(pieces_per_row)
        ]
        list_columns = [
            ragged.to_list_array(items[masks != 0], row_offsets)
            for items in (piece_ids, masks)
        ]
        matches = pa.table(
            [piece_rows["block"], *list_columns, pa.nulls(piece_rows.num_rows)],
            schema=FINDINGS_SCHEMA,
        )
        return pa.concat_tables(
            [metadata_rows, matches.filter(np.diff(row_offsets) > 0)]
        )

    def cut_repeats(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        """Merge a block's repeated windows into spans and remove those spans from the text."""
        block = _DocumentBlock(docs)
        window_starts = self._repeated_windows(matches)
        doc_indices = block.document_at(window_starts)
        is_span_start = ragged.run_start_mask(doc_indices)
        is_span_start[1:] |= np.diff(window_starts) > self.length
        is_span_end = np.roll(is_span_start, -1)
        starts, ends, doc_indices = (
            window_starts[is_span_start],
            window_starts[is_span_end] + self.length,
            doc_indices[is_span_start],
        )

        coverage_deltas = np.zeros(len(block.data) + 1, np.int8)
        coverage_deltas[starts] += 1
        coverage_deltas[ends] -= 1
        remaining_bytes = block.data[
            np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0
        ]
        row_offsets = np.searchsorted(doc_indices, np.arange(len(block.offsets)))
        bounds = [
            positions - block.offsets[doc_indices] for positions in (starts, ends)
        ]
        columns = [
            block.doc_ids,
            block.copies,
            np.diff(block.offsets),
            ragged.to_list_array(
                pa.StructArray.from_arrays(bounds, fields=list(_SPAN_TYPE)), row_offsets
            ),
            ragged.to_binary_array(
                remaining_bytes,
                block.offsets - ragged.lengths_to_offsets(ends - starts)[row_offsets],
            ),
        ]
        return pa.table(columns, schema=RESULT_SCHEMA)

    def _anchored_runs(
        self, block: _DocumentBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of windows that share an anchor.

        An anchor is its shard id times 2^32 plus a 32-bit hash. Shard size is bounded, so the collision
        rate does not depend on corpus size. Collisions only cost extra work.
        """
        words = ragged.sliding_uint64(block.data, self.length)
        is_doc_start = np.zeros(len(block.data) + 1, bool)
        is_doc_start[block.offsets] = True
        runs = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for start in range(0, len(block.data), _CACHED_WINDOWS):
            end = min(start + _CACHED_WINDOWS, len(block.data))
            min_hashes = self._least_hashes(
                words[start : end + self.length], end - start
            )
            run_starts = np.flatnonzero(
                ragged.run_start_mask(min_hashes) | is_doc_start[start:end]
            )
            runs.append((start + run_starts, min_hashes[run_starts]))
        starts, min_hashes = map(np.concatenate, zip(*runs))
        window_start_limits = (
            block.offsets[block.document_at(starts) + 1] - self.length + 1
        )
        window_counts = np.minimum(
            np.diff(starts, append=len(block.data)), window_start_limits - starts
        )
        starts, window_counts, min_hashes = (
            values[window_counts > 0] for values in (starts, window_counts, min_hashes)
        )
        mixed_hashes = (
            min_hashes ^ min_hashes >> np.uint64(29)
        ) * ragged.GOLDEN_RATIO_64
        shards = (mixed_hashes >> np.uint64(32)).astype(np.int64) % self.shards
        return starts, window_counts, shards << 32 | mixed_hashes.astype(np.uint32)

    def _least_hashes(self, words: np.ndarray, count: int) -> np.ndarray:
        """Return the minimum n-gram hash of each of ``count`` windows, with n = 2/5 of a window, at least 8."""
        ngram_length = max(8, self.length * 2 // 5)
        ngrams_per_window = self.length - ngram_length + 1
        hashes = np.zeros(count + ngrams_per_window - 1, np.uint64)
        for offset in (*range(0, ngram_length - 8, 8), ngram_length - 8):
            hashes ^= hashes >> np.uint64(32)
            hashes += words[offset : offset + len(hashes)]
            hashes *= ragged.GOLDEN_RATIO_64
        ngrams_covered = 1
        while ngrams_covered < ngrams_per_window:
            step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            ngrams_covered += step
        return hashes

    def _parcel(
        self,
        block: _DocumentBlock,
        uses: np.ndarray,
        shards: np.ndarray,
        first_piece_id: int,
    ) -> pa.Table:
        """Deduplicate the pieces in ``uses`` and group them by shard. Writes their ids into ``uses`` in place."""
        sizes = uses["windows"].astype(np.int64) + self.length - 1
        content = block.data[ragged.concat_ranges(uses["start"], sizes)]
        pieces = ragged.to_binary_array(
            content, ragged.lengths_to_offsets(sizes)
        ).dictionary_encode()
        piece_indices = pieces.indices.to_numpy()
        # Occurrences are in document order, so a piece's first occurrence has its smallest document id.
        _, first_use = np.unique(piece_indices, return_index=True)
        doc_ids = block.ages[block.document_at(uses["start"])]
        shards = shards[first_use]
        if (is_hot := shards < 0).any():
            shards[is_hot] = self._shard_by_content(pieces.dictionary.filter(is_hot))

        order, target_shards, row_offsets = ragged.group_by_key(shards)
        piece_ids = first_piece_id + np.argsort(order)
        uses["piece"] = np.where(
            doc_ids > doc_ids[first_use][piece_indices], -1, piece_ids[piece_indices]
        )
        data, offsets = ragged.to_flat_bytes(pieces.dictionary.take(order))
        columns = [
            target_shards,
            np.full(len(target_shards), block.number),
            first_piece_id + row_offsets[:-1],
            ragged.to_list_array(uses["windows"][first_use[order]], row_offsets),
            ragged.to_list_array(doc_ids[first_use[order]], row_offsets),
            self._packed(data, offsets[row_offsets]),
            pa.nulls(len(target_shards)),
        ]
        return pa.table(columns, schema=PIECES_SCHEMA)

    def _packed(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if not self.deflates:
            return ragged.to_binary_array(data, offsets)
        return pa.array(
            [
                zlib.compress(data[start:end], 1, _RAW_DEFLATE_WBITS)
                for start, end in pairwise(offsets)
            ]
        )

    def _unpacked(self, payloads: pa.ChunkedArray) -> np.ndarray:
        if not self.deflates:
            return ragged.to_flat_bytes(payloads)[0]
        return np.frombuffer(
            b"".join(
                zlib.decompress(payload, _RAW_DEFLATE_WBITS)
                for payload in payloads.to_pylist()
            ),
            np.uint8,
        )

    def _shard_by_content(self, single_windows: pa.Array) -> np.ndarray:
        hashes = np.zeros(len(single_windows), np.uint64)
        for column in (
            ragged.to_flat_bytes(single_windows)[0].reshape(-1, self.length).T
        ):
            hashes = (hashes + column) * ragged.GOLDEN_RATIO_64
        return (hashes >> np.uint64(32)).astype(np.int64) % self.shards

    def _earliest_documents(
        self, pieces: pa.Array, piece_doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the smallest id of a document containing each window, and each piece's window offset.

        Equal windows are adjacent in the suffix array of the pieces.
        """
        text, offsets = ragged.to_flat_bytes(pieces)
        window_counts = np.diff(offsets) - self.length + 1
        starts = ragged.concat_ranges(offsets[:-1], window_counts)
        min_doc_ids = np.repeat(piece_doc_ids, window_counts)
        sorter = SuffixSorter(text)
        for bucket in sorter.buckets(starts, self.bucket_size):
            group_starts = np.flatnonzero(
                ~sorter.shares_prefix(starts[bucket], self.length)
            )
            group_min_ids = np.minimum.reduceat(min_doc_ids[bucket], group_starts)
            min_doc_ids[bucket] = np.repeat(
                group_min_ids, np.diff(group_starts, append=len(bucket))
            )
        return min_doc_ids, ragged.lengths_to_offsets(window_counts)

    @staticmethod
    def _repeated_windows(matches: pa.Table) -> np.ndarray:
        """Return the block offsets of the windows to remove, in ascending order."""
        uses = np.frombuffer(
            b"".join(matches["uses"].drop_null().to_pylist()), _PIECE_USE_DTYPE
        )
        masks = np.zeros(len(uses) + 1, np.int64)
        masks[-1] = -1
        masks[np.asarray(pc.list_flatten(matches["pieces"]))] = pc.list_flatten(
            matches["masks"]
        )
        uses = uses[masks[uses["piece"]] != 0]
        offset_in_piece = ragged.concat_ranges(0, uses["windows"])
        is_repeated = (
            np.repeat(masks[uses["piece"]], uses["windows"]) >> offset_in_piece & 1
        )
        return (np.repeat(uses["start"], uses["windows"]) + offset_in_piece)[
            is_repeated == 1
        ]


class _SortState:
    """Partially sorted items, where ``heads`` marks the start of each run of tied items."""

    def __init__(self, items: np.ndarray):
        self.items = items
        self.heads = np.arange(len(items)) == 0

    def tied(self) -> np.ndarray:
        return np.flatnonzero(~(self.heads & np.append(self.heads[1:], True)))

    def refine(self, tied: np.ndarray, keys: np.ndarray) -> None:
        """Sort each tied run by ``keys``, and split it where they differ."""
        key_order = np.argsort(keys)
        composite_keys = np.cumsum(self.heads[tied])[key_order] << 32 | np.arange(
            len(tied)
        )
        order = key_order[np.sort(composite_keys) & 0xFFFFFFFF]
        self.items[tied] = self.items[tied[order]]
        keys = keys[order]
        self.heads[tied[1:]] |= keys[1:] != keys[:-1]


class SuffixSorter:
    """Sorts selected suffixes of a byte string blockwise (Kärkkäinen, "Fast BWT in small space", 2007).

    Only the suffixes at difference-cover positions are ranked in advance. For any two suffixes, some shift
    below ``COVER_PERIOD`` puts both on cover positions. Once their first ``COVER_PERIOD`` bytes tie, a
    single rank comparison therefore orders them, however long their common prefix is. This lets each
    bucket of the suffix array be sorted, consumed and discarded independently.
    """

    def __init__(self, text: np.ndarray):
        self._words = ragged.sliding_uint64(text, 3 * COVER_PERIOD, ">")
        in_cover = np.isin(np.arange(2 * COVER_PERIOD) % COVER_PERIOD, DIFFERENCE_COVER)
        shifted_cover = np.lib.stride_tricks.sliding_window_view(
            in_cover, COVER_PERIOD
        )[:COVER_PERIOD]
        self._shift_to_cover = (shifted_cover[:, None] & shifted_cover[None, :]).argmax(
            axis=2
        )
        self._place_in_cover = np.cumsum(in_cover[:COVER_PERIOD]) - 1
        self._ranks = self._rank_sample(len(text))

    def buckets(self, starts: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts``, as indices into it, in buckets of about ``bucket_size``.

        Suffixes with the same first eight bytes share a bucket.
        """
        prefixes = self._word(starts)
        stride = max(1, bucket_size // _SAMPLES_PER_BUCKET)
        splitters = np.unique(np.sort(prefixes[::stride])[:: bucket_size // stride])
        bucket_ids = np.searchsorted(splitters[1:], prefixes, side="right")
        for bucket in range(len(splitters)):
            state = self._sort_by_prefix(
                np.flatnonzero(bucket_ids == bucket), starts.__getitem__
            )
            self._break_ties(state, starts)
            yield state.items

    def shares_prefix(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix shares its first ``length`` bytes (at least 8) with the previous one."""
        candidates = np.arange(1, len(suffixes))
        for offset in (
            *range(0, length - _WORD_BYTES, _WORD_BYTES),
            length - _WORD_BYTES,
        ):
            candidates = candidates[
                self._words[suffixes[candidates] + offset]
                == self._words[suffixes[candidates - 1] + offset]
            ]
        matches_previous = np.zeros(len(suffixes), bool)
        matches_previous[candidates] = True
        return matches_previous

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _sort_by_prefix(
        self, items: np.ndarray, position: Callable[[np.ndarray], np.ndarray]
    ) -> _SortState:
        state = _SortState(items)
        for offset in range(0, COVER_PERIOD, _WORD_BYTES):
            tied = state.tied()
            state.refine(tied, self._word(position(state.items[tied]) + offset))
        return state

    def _rank_sample(self, length: int) -> np.ndarray:
        """Rank the difference-cover suffixes by prefix doubling, starting from one period."""
        cover = np.array(DIFFERENCE_COVER)
        n_samples = (length // COVER_PERIOD + 2) * len(cover)
        state = self._sort_by_prefix(
            np.arange(n_samples),
            lambda indices: indices // len(cover) * COVER_PERIOD
            + cover[indices % len(cover)],
        )
        ranks = np.empty(n_samples, np.int32)
        changed, step = np.arange(n_samples), len(cover)
        while len(changed):
            ranks[state.items[changed]] = np.maximum.accumulate(
                np.where(state.heads[changed], changed, 0)
            )
            changed = state.tied()
            successors = state.items[changed] + step
            # Past the end of the text, the shorter suffix sorts first.
            state.refine(
                changed,
                np.where(
                    successors < n_samples,
                    ranks[np.minimum(successors, n_samples - 1)],
                    -successors,
                ),
            )
            step *= 2
        return ranks

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + self._place_in_cover[positions % COVER_PERIOD]
        ]

    def _break_ties(self, state: _SortState, starts: np.ndarray) -> None:
        """Quicksort all tied runs at once, using the middle suffix of each run as its pivot."""
        while len(tied := state.tied()):
            suffixes = starts[state.items[tied]]
            run_starts = np.flatnonzero(state.heads[tied])
            run_lengths = np.diff(run_starts, append=len(tied))
            pivots = np.repeat(suffixes[run_starts + run_lengths // 2], run_lengths)
            shift = self._shift_to_cover[suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
            state.refine(
                tied, np.sign(self._rank(suffixes + shift) - self._rank(pivots + shift))
            )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Cut out the passages that an earlier document holds too."
    )
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument(
        "output", help="new folder for the removed spans and the bytes that stay"
    )
    parser.add_argument(
        "--min-length", type=int, default=50, help="shortest passage, in bytes"
    )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("repeated_spans")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    docs_df = spark.read.parquet(args.documents)
    remove_repeated_spans(docs_df, args.min_length).write.parquet(args.output)


if __name__ == "__main__":
    main()
