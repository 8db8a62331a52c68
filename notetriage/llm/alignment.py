"""Align the tokens that two tokenizers produce for the same texts, for cross-tokenizer distillation.

Side A is a byte-level BPE tokenizer and side B a SentencePiece model. Two tokens are *linked* if their
byte spans overlap, and the token boundaries shared by both sides split a text into *groups*.

Most groups have one token on each side, so the two arrays of end offsets match at a constant index
shift (a diagonal). A galloping search finds the end of each such run and skips it in one step. Only the
irregular group that follows is scanned token by token, which determines the next shift.
"""

from __future__ import annotations

import argparse
import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.llm import ragged
from notetriage.llm.corpus import ensure_parallelism, text_or_empty
from notetriage.llm.pieces import SentencePieceEncoder
from notetriage.llm.vocabularies import (
    SENTENCEPIECE_MODEL_FILE,
    SentencePieceModel,
    WordTokenCache,
    any_piece_model,
    read_tokenizer,
    tokenizer_file,
)
from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.scratch import ScratchTable

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_BROADCAST_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = (
    "struct<a_ids array<int>, b_ids array<int>, first_b array<int>, last_b array<int>>"
)
_SUMMARY_SCHEMA = (
    "struct<n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
    " pairs array<long>, repeats array<int>>"
)
# Bits per token id when an A id and a B id are packed into one integer.
_ID_BITS = 20
# A batch is split into lanes of this many tokens, which are scanned in lockstep with vectorised operations.
_LANE_TOKENS = 64
_WORDS_PER_CALL = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Separators that can follow an id when groups are serialised as ``a1,a2|b1;a3|b2,b3``.
_SEPARATORS = (",", "|", ";", "")


def aligned_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return alignment statistics for each document, including the corpus frequency of its links."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    files = (
        tokenizer_file(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE)
    )
    return LinkStatistics(align(ensure_parallelism(docs), *files)).by_document()


def align(
    docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str
) -> DataFrame:
    """Return ``(doc_id, alignment)`` for each input row, without a shuffle.

    An alignment has ``a_ids`` and ``b_ids``, plus ``first_b`` and ``last_b``: for each A token, the
    zero-based indexes of its first and last linked B tokens. A group ends where the next ``first_b``
    differs from ``last_b``. Both sides encode the text with a leading space and treat special tokens
    as plain text.

    Null and empty texts produce no tokens. Neither do texts that fail to round-trip byte for byte on
    either side, such as those containing U+2581 or invalid UTF-8. Texts are never truncated. ``doc_id``
    is passed through, so null and duplicate ids are kept. Other columns are ignored, and empty input
    gives an empty result.
    """
    side_a = read_tokenizer(byte_tokenizer_file)
    side_b = read_tokenizer(piece_model_file)
    vocabs = parse_byte_vocabulary(side_a), vars(any_piece_model(side_b))
    if max(len(vocab["surfaces"]) for vocab in vocabs) > 1 << _ID_BITS:
        raise ConfigurationError(
            f"A vocabulary may have {1 << _ID_BITS} entries at most"
        )
    if vocabs[1]["space_follows"]:
        raise ConfigurationError(
            "Side B must put its added space in front of a text, as side A does"
        )
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(vocabs)

    @F.arrow_udf(_ALIGNMENT_SCHEMA)
    def align_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = None
        for texts in batches:
            aligner = aligner or TokenAligner(*broadcast_vocabs.value)
            for chunk in ragged.slice_by_size(
                pc.binary_length(texts).to_numpy(), ragged.MAX_BATCH_BYTES
            ):
                yield aligner.align(texts[chunk])

    return docs.select(
        F.col("doc_id").cast("long"),
        align_udf(text_or_empty().cast("binary")).alias("alignment"),
    )


class LinkStatistics:
    """Document frequency of each linked token id pair in the output of ``align``, counting duplicate rows.

    The texts are tokenised once. Each row's distinct pairs are materialised, and only counts are shuffled.
    """

    def __init__(self, alignments: DataFrame):
        summaries = alignments.select(
            "doc_id", _summary_column("alignment").alias("summary")
        )
        self._documents = ScratchTable(
            summaries.withColumn("row", F.monotonically_increasing_id())
        ).rows
        counts = (
            self._documents.select(F.explode("summary.pairs").alias("pair"))
            .groupBy("pair")
            .count()
        )
        # Window partitions are bounded: an A id has at most one row per entry in B's vocabulary.
        max_count = F.max("count").over(
            Window.partitionBy(F.shiftright("pair", _ID_BITS))
        )
        self._counts = ScratchTable(
            counts.withColumn("is_best", F.col("count") == max_count),
            pairs=F.count("*"),
        )

    def by_pair(self) -> DataFrame:
        """Return ``(a_id, b_id, n_documents, is_best)``. ``is_best`` flags each A id's top count, including ties."""
        return self._counts.rows.select(
            F.shiftright("pair", _ID_BITS).cast("int").alias("a_id"),
            (F.col("pair") % (1 << _ID_BITS)).cast("int").alias("b_id"),
            F.col("count").alias("n_documents"),
            "is_best",
        )

    def by_document(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each row.

        ``n_best`` counts the links whose pair is flagged ``is_best``, and ``count_sum`` sums the document
        frequencies of all links. A row without tokens gets zeros and an empty digest. Above
        ``max_broadcast_pairs``, the pair counts are split into hash buckets and broadcast one bucket
        per scan, so a pair that occurs in every document never becomes a hot key.
        """
        n_buckets = max(
            1, math.ceil(self._counts.totals["pairs"] / max_broadcast_pairs)
        )
        partials = [
            ScratchTable(self._weighed(F.pmod(F.xxhash64("pair"), n_buckets) == i)).rows
            for i in range(n_buckets)
        ]
        size_cols = ("n_a", "n_b", "n_groups", "n_links")
        sum_cols = ("n_best", "count_sum")
        totals = (
            reduce(DataFrame.union, partials)
            .groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
        )
        return self._documents.join(totals, "row", "left").select(
            "doc_id",
            *(f"summary.{name}" for name in size_cols),
            *(F.zeroifnull(name).alias(name) for name in sum_cols),
            "summary.groups_sha256",
        )

    def _weighed(self, bucket_filter: Column) -> DataFrame:
        links = self._documents.select(
            "row", "summary.repeats", F.posexplode("summary.pairs").alias("at", "pair")
        )
        links_with_counts = links.select(
            "row", "pair", F.get("repeats", "at").alias("repeats")
        ).join(F.broadcast(self._counts.rows.filter(bucket_filter)), "pair")
        return links_with_counts.groupBy("row").agg(
            F.sum(F.col("repeats") * F.col("is_best").cast("int")).alias("n_best"),
            F.sum(F.col("repeats") * F.col("count")).alias("count_sum"),
        )


def parse_byte_vocabulary(serialized: bytes) -> dict:
    """Return a byte-level tokenizer's JSON (``description``) and the bytes of each token id (``surfaces``)."""
    config = json.loads(serialized)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not splits_words
        or config.get("normalizer")
        or not all(token["special"] for token in added_tokens)
    ):
        raise ConfigurationError(
            "Side A must be a byte-level tokenizer without a normaliser or added words"
        )
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: "" for token in added_tokens}
    surfaces = (
        id_to_token.get(i, "").translate(byte_decoder).encode("latin-1")
        for i in range(max(id_to_token) + 1)
    )
    return {"description": serialized, "surfaces": pa.array(surfaces, pa.binary())}


class TokenAligner:
    def __init__(self, side_a: dict, side_b: dict):
        self._library = tokenizers.Tokenizer.from_buffer(side_a["description"])
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        self._a_surfaces = side_a["surfaces"]
        self._b_surfaces = side_b["surfaces"]
        self._a_sizes = pc.binary_length(self._a_surfaces).to_numpy()
        self._a_words = WordTokenCache(self._split)
        self._b_encoder = SentencePieceEncoder(SentencePieceModel(**side_b))

    def align(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = ragged.to_flat_bytes(texts)
        b_tokens = self._b_encoder.ids(self._b_encoder.normalize(data, offsets))
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        sanitized = data.copy()
        sanitized[ragged.find_invalid_utf8(data, offsets)] = ord("?")
        is_word_start = _word_start_mask(sanitized)
        is_word_start[offsets[:-1]] = True
        a_tokens = self._a_words.tokens(
            sanitized, np.flatnonzero(is_word_start), offsets
        )

        prefixed = ragged.to_binary_array(data, offsets)
        is_valid = _decodes_to_text(
            self._a_surfaces, *a_tokens, prefixed
        ) & _decodes_to_text(self._b_surfaces, *b_tokens, prefixed)
        a_ids, a_offsets, a_ends = _select_tokens(self._a_surfaces, *a_tokens, is_valid)
        b_ids, b_offsets, b_ends = _select_tokens(self._b_surfaces, *b_tokens, is_valid)
        last_b = find_last_aligned_tokens(a_ends, b_ends)
        first_b = np.append(0, last_b + (a_ends == b_ends[last_b]))[:-1]
        row_starts = np.repeat(b_offsets[:-1], np.diff(a_offsets))
        b_indexes = (
            ragged.to_list_array((b - row_starts).astype(np.int32), a_offsets)
            for b in (first_b, last_b)
        )
        fields = [
            ragged.to_list_array(a_ids, a_offsets),
            ragged.to_list_array(b_ids, b_offsets),
            *b_indexes,
        ]
        return pa.StructArray.from_arrays(
            fields, ["a_ids", "b_ids", "first_b", "last_b"]
        )

    def _split(self, words: pa.Array) -> pa.Array:
        """Tokenise each word with side A, concatenating words into one call where no token can span them."""
        data, offsets = ragged.to_flat_bytes(words)
        can_concat = _word_start_mask(data)[offsets[:-1]]
        can_concat[::_WORDS_PER_CALL] = False
        texts = ragged.to_binary_array(
            data, np.append(offsets[:-1][~can_concat], len(data))
        ).view(pa.string())
        # Encode one text per call so that the tokenizers library stays on the task's single core.
        encoded = (
            self._library.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for (encoding,) in encoded]
        )
        return ragged.to_list_array(
            ids, np.searchsorted(ragged.lengths_to_offsets(self._a_sizes[ids]), offsets)
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag each space that is followed by non-whitespace. A byte-level tokenizer always splits there."""
    is_non_whitespace = np.arange(256) > ord(" ")
    is_non_whitespace[_WHITESPACE_LEAD_BYTES] = False
    return (data == ord(" ")) & np.append(is_non_whitespace[data[1:]], False)


def _decodes_to_text(
    surfaces: pa.Array, ids: np.ndarray, offsets: np.ndarray, texts: pa.Array
) -> np.ndarray:
    data, byte_offsets = ragged.to_flat_bytes(surfaces.take(ids))
    return np.asarray(
        pc.equal(ragged.to_binary_array(data, byte_offsets[offsets]), texts)
    )


def _select_tokens(
    surfaces: pa.Array, ids: np.ndarray, offsets: np.ndarray, row_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the token ids of the selected rows, every row's offset into them, and each token's end byte offset."""
    ids = ids[np.repeat(row_mask, np.diff(offsets))]
    ends = np.cumsum(pc.binary_length(surfaces).to_numpy()[ids], dtype=np.int32)
    return ids, ragged.lengths_to_offsets(np.diff(offsets) * row_mask), ends


def find_last_aligned_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each A token, return the index of the B token that contains its last byte.

    Both arrays must be strictly increasing and end with the same value.
    """
    n = len(a_ends)
    a = np.arange(0, n, _LANE_TOKENS)
    b = np.searchsorted(b_ends, a_ends[a])
    stops = np.minimum(a + _LANE_TOKENS, n)
    # Pad with different sentinels so that the arrays never match past their ends.
    a_ends = np.pad(a_ends, (0, 2 * _LANE_TOKENS), constant_values=-1)
    b_ends = np.pad(b_ends, (0, 2 * _LANE_TOKENS), constant_values=-2)
    shifts = np.empty(n, np.int64)
    has_shift = np.zeros(n, bool)
    while len(a):
        shifts[a], has_shift[a] = b - a, True
        lanes, width = np.arange(len(a)), 4
        while len(lanes):
            matches = (
                sliding_window_view(a_ends, width)[a[lanes]]
                == sliding_window_view(b_ends, width)[b[lanes]]
            )
            run_lengths = matches.argmin(axis=1)
            run_lengths[(run_lengths == 0) & matches[:, 0]] = width
            a[lanes] += run_lengths
            b[lanes] += run_lengths
            lanes = lanes[(run_lengths == width) & (a[lanes] < stops[lanes])]
            width = 2 * width

        lanes = np.flatnonzero(a < stops)
        while len(lanes):
            a_pos, b_pos = a[lanes], b[lanes]
            shifts[a_pos], has_shift[a_pos] = b_pos - a_pos, True
            a_ends_first = a_ends[a_pos] < b_ends[b_pos]
            a[lanes], b[lanes] = a_pos, b_pos = (
                a_pos + a_ends_first,
                b_pos + ~a_ends_first,
            )
            lanes = lanes[(a_ends[a_pos] != b_ends[b_pos]) & (a_pos < stops[lanes])]
        is_active = a < stops
        a = a[is_active]
        b = b[is_active]
        stops = stops[is_active]

    run_starts = np.flatnonzero(has_shift)
    return np.arange(n) + np.repeat(shifts[run_starts], np.diff(run_starts, append=n))


def _summary_column(alignment: Column | str) -> Column:
    """Summarise an alignment column.

    When chained directly onto the alignment UDF, this runs in the same Python worker, so tokens never
    reach the JVM.
    """

    @F.arrow_udf(_SUMMARY_SCHEMA)
    def summarize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in ragged.slice_by_size(
                batch.field("a_ids").value_lengths().to_numpy(), ragged.MAX_BATCH_BYTES
            ):
                yield summarize_alignments(batch[chunk])

    return summarize_udf(alignment)


def summarize_alignments(alignments: pa.StructArray) -> pa.StructArray:
    """Return each alignment's sizes, group digest, and distinct ``pairs`` with their counts (``repeats``)."""
    (a_ids, n_a), (b_ids, n_b), (first_b, _), (last_b, _) = map(
        ragged.flat_items, alignments.flatten()
    )
    a_offsets = ragged.lengths_to_offsets(n_a)
    link_counts = last_b - first_b + 1
    first_b = first_b + np.repeat(ragged.lengths_to_offsets(n_b)[:-1], n_a)
    a_starts = np.flatnonzero(first_b != np.append(-1, first_b + link_counts - 1)[:-1])
    group_offsets = np.searchsorted(a_starts, a_offsets)

    row_keys = np.arange(len(n_a) + 1) << 2 * _ID_BITS
    token_keys = np.repeat(row_keys[:-1], n_a) | a_ids.astype(np.int64) << _ID_BITS
    link_keys = (
        np.repeat(token_keys, link_counts)
        | b_ids[ragged.concat_ranges(first_b, link_counts)]
    )
    distinct_keys, pair_counts = np.unique(link_keys, return_counts=True)
    pair_offsets = np.searchsorted(distinct_keys, row_keys)
    fields = {
        "n_a": n_a.astype(np.int64),
        "n_b": n_b.astype(np.int64),
        "n_groups": np.diff(group_offsets),
        "n_links": np.diff(ragged.lengths_to_offsets(link_counts)[a_offsets]),
        "groups_sha256": _compute_group_digests(
            a_ids, b_ids, a_starts, first_b[a_starts], group_offsets
        ),
        "pairs": ragged.to_list_array(
            distinct_keys & ((1 << 2 * _ID_BITS) - 1), pair_offsets
        ),
        "repeats": ragged.to_list_array(pair_counts.astype(np.int32), pair_offsets),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_group_digests(
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    a_starts: np.ndarray,
    b_starts: np.ndarray,
    group_offsets: np.ndarray,
) -> pa.Array:
    """Return the SHA-256 of each row's serialised groups, given each group's start index on both sides."""
    a_starts = np.append(a_starts, len(a_ids))
    b_starts = np.append(b_starts, len(b_ids))
    codes = np.empty(len(a_ids) + len(b_ids), np.int32)
    codes[np.arange(len(a_ids)) + np.repeat(b_starts[:-1], np.diff(a_starts))] = a_ids
    codes[np.arange(len(b_ids)) + np.repeat(a_starts[1:], np.diff(b_starts))] = b_ids
    codes *= len(_SEPARATORS)
    row_offsets = (a_starts + b_starts)[group_offsets]
    codes[a_starts[1:] + b_starts[:-1] - 1] += _SEPARATORS.index("|")
    codes[a_starts[1:] + b_starts[1:] - 1] += _SEPARATORS.index(";")
    codes[np.unique(row_offsets[row_offsets > 0]) - 1] += _SEPARATORS.index(
        ""
    ) - _SEPARATORS.index(";")

    is_used = np.bincount(codes) > 0
    ids, separators = np.divmod(np.flatnonzero(is_used), len(_SEPARATORS))
    code_strings = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()), pc.take(_SEPARATORS, separators), ""
    )
    text, byte_offsets = ragged.to_flat_bytes(
        code_strings.take(ragged.lengths_to_offsets(is_used)[codes])
    )
    rows = (
        text[start:end] for start, end in pairwise(byte_offsets[row_offsets].tolist())
    )
    return pa.array(
        [hashlib.sha256(row).hexdigest() if len(row) else "" for row in rows],
        pa.string(),
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Align two tokenizers on a corpus, and count the ids that they link."
    )
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument(
        "byte_tokenizer", help="JSON file of a byte-level BPE tokenizer"
    )
    parser.add_argument("piece_model", help="file of a SentencePiece model")
    parser.add_argument("output", help="folder for the new tables alignments and pairs")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("alignment")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    docs = ensure_parallelism(spark.read.parquet(args.documents))
    align(docs, args.byte_tokenizer, args.piece_model).write.parquet(
        f"{args.output}/alignments"
    )
    LinkStatistics(
        spark.read.parquet(f"{args.output}/alignments")
    ).by_pair().write.parquet(f"{args.output}/pairs")


if __name__ == "__main__":
    main()
