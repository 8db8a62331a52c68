"""SentencePiece encoding with byte spans into the original text, and decoding of token ids.

A model normalises text before tokenising it: it applies the longest matching rule of its compiled
character map at each position, may collapse whitespace, and adds a dummy space. This module tracks,
for every normalised byte, the source offset at which its rule started. A token's span is given by the
source offsets of its two boundaries, so labels can be mapped between the original text and the tokens.

The alignment is independent of the tokenisation algorithm. Plain BPE models merge pairs once per distinct
word. Unigram models accumulate scores over the whole text, and user-defined pieces may cross word
boundaries, so in those cases the full text is tokenised by the sentencepiece library.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.llm import ragged
from notetriage.llm.corpus import ensure_parallelism, text_or_empty
from notetriage.llm.merging import PairMerger
from notetriage.llm.vocabularies import (
    BYTE,
    NORMAL,
    SENTENCEPIECE_MODEL_FILE,
    SPACE_MARKER,
    TEXT_PIECE_TYPES,
    UNKNOWN,
    SentencePieceModel,
    WordTokenCache,
    any_piece_model,
    read_tokenizer,
    tokenizer_file,
)
from notetriage.session import SESSION_DEFAULTS

_SPACE = ord(" ")
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_CHUNK_TOKENS = 1 << 20
# Appending this protobuf field to a serialised model disables its character map, dummy space and space collapsing.
_IDENTITY_NORMALIZER_SPEC = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with an EOS id and decode it, returning digests and the number of bytes spanned."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return SentencePieceCodec(
        spark, tokenizer_file(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    ).round_trip(ensure_parallelism(docs))


class SentencePieceCodec:
    """Shuffle-free encoder and decoder whose ids, spans and texts match the sentencepiece library."""

    def __init__(self, spark: SparkSession, model_file: str):
        self._model = any_piece_model(read_tokenizer(model_file))
        self._sent = spark.sparkContext.broadcast(vars(self._model))

    def encode(
        self, docs: DataFrame, add_begin: bool = False, add_end: bool = False
    ) -> DataFrame:
        """Return ``(doc_id, ids, starts, ends)`` per input row: token ids and their UTF-8 byte spans.

        Spans are zero-based and end-exclusive. When one character or rule produces several tokens, the
        last gets the span and the others get empty spans, as do the dummy space and the BOS/EOS ids.

        Null or empty text yields only the requested BOS/EOS ids, and text is never truncated. Each
        invalid UTF-8 byte is treated as a replacement character. Null and duplicate ``doc_id`` values
        are passed through. Other columns are ignored, and empty input gives an empty result.
        """
        encode = self._encoding(add_begin, add_end)
        return _select_texts(docs).mapInArrow(
            encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode with an EOS id and decode, returning ``doc_id, n_tokens, ids_sha256, decoded_sha256, n_bytes``.

        Both steps run in the same Python worker, so tokens are never sent to the JVM.
        """
        encode = self._encoding(add_begin=False, add_end=True)
        digest = partial(digest_rows, model=self._sent)
        schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes long"
        return _select_texts(docs).mapInArrow(
            lambda batches: digest(encode(batches)), schema
        )

    def decoded(self, ids: Column | str) -> Column:
        """Decode each id array to text. Null arrays are empty; null or out-of-range ids map to the unknown token."""
        model = self._sent

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = SentencePieceDecoder(SentencePieceModel(**model.value))
            for batch in batches:
                for rows in ragged.slice_by_size(
                    batch.value_lengths().fill_null(0).to_numpy(), _CHUNK_TOKENS
                ):
                    yield decoder.decode(batch[rows])

        return decoded(ids)

    def _encoding(self, add_begin: bool, add_end: bool) -> partial:
        before = [self._model.begin_id] * add_begin
        after = [self._model.end_id] * add_end
        if None in before + after:
            raise ConfigurationError(
                "The model lacks the begin or end piece that was asked for"
            )
        return partial(encode_rows, model=self._sent, before=before, after=after)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def encode_rows(
    batches: Iterable[pa.RecordBatch], model, before: list[int], after: list[int]
) -> Iterator[pa.RecordBatch]:
    """Tokenise ``text``, prepending the ``before`` ids and appending ``after``. ``model`` is a broadcast variable."""
    encoder = None
    for batch in ragged.split_batches(batches):
        encoder = encoder or SentencePieceEncoder(SentencePieceModel(**model.value))
        ids, starts, ends, offsets = encoder.encode(batch["text"])
        text_lengths = pc.binary_length(batch["text"]).to_numpy()
        is_suffix = np.array([False] * len(before) + [True] * len(after), bool)
        insert_at = np.where(is_suffix, offsets[1:, None], offsets[:-1, None]).ravel()
        added_ids = np.tile(before + after, len(text_lengths))
        added_spans = (text_lengths[:, None] * is_suffix).ravel()
        offsets = offsets + len(is_suffix) * np.arange(len(offsets))
        columns = {
            "ids": (ids, added_ids),
            "starts": (starts, added_spans),
            "ends": (ends, added_spans),
        }
        lists = {
            name: ragged.to_list_array(np.insert(values, insert_at, added), offsets)
            for name, (values, added) in columns.items()
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **lists})


def digest_rows(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """Hash the space-joined ids and the decoded text of each encoded row. Every row must have at least one token."""
    decoder = SentencePieceDecoder(SentencePieceModel(**model.value))
    id_strings = pa.array(np.arange(len(model.value["kinds"]))).cast(pa.string())

    def sha256_hex(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(text).hexdigest()
                for text in texts.view(pa.binary()).to_pylist()
            ],
            pa.string(),
        )

    for batch in batches:
        ids = batch["ids"]
        offsets = batch["ids"].offsets.to_numpy()
        starts, ends = (batch[name].values.to_numpy() for name in ("starts", "ends"))
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets).astype(np.int64),
            "ids_sha256": sha256_hex(
                pc.binary_join(
                    ragged.to_list_array(id_strings.take(ids.values), offsets), " "
                )
            ),
            "decoded_sha256": sha256_hex(decoder.decode(ids)),
            "n_bytes": (ends[offsets[1:] - 1] - starts[offsets[:-1]]).astype(np.int64),
        }
        yield pa.record_batch(columns)


class AlignedText(NamedTuple):
    """A batch of rewritten texts aligned to their originals. Source offsets are relative to the whole batch."""

    data: np.ndarray
    offsets: np.ndarray
    # For each byte, the source offset at which its character or rule started.
    sources: np.ndarray
    # For each text, the source offset at which it ends.
    limits: np.ndarray

    @classmethod
    def unchanged(cls, data: np.ndarray, offsets: np.ndarray) -> AlignedText:
        return cls(data, offsets, np.arange(len(data), dtype=np.int32), offsets[1:])

    def replace(
        self,
        starts: np.ndarray,
        lengths: np.ndarray | int,
        replacement: pa.Array | bytes,
    ) -> AlignedText:
        """Replace the given byte ranges, which must be sorted, non-overlapping and non-empty."""
        if not len(starts):
            return self
        inserted, bounds = ragged.to_flat_bytes(
            pa.repeat(replacement, len(starts))
            if isinstance(replacement, bytes)
            else replacement
        )
        sizes = np.ones(len(self.data), np.int32)
        sizes[ragged.concat_ranges(starts, np.broadcast_to(lengths, len(starts)))] = 0
        sizes[starts] = np.diff(bounds)
        new_positions = ragged.lengths_to_offsets(sizes)
        data = np.repeat(self.data, sizes)
        data[ragged.concat_ranges(new_positions[starts], sizes[starts])] = inserted
        return AlignedText(
            data,
            new_positions[self.offsets],
            np.repeat(self.sources, sizes),
            self.limits,
        )

    def space_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and text index of each run of spaces."""
        spaces = np.flatnonzero(self.data == _SPACE)
        text_indices = np.searchsorted(self.offsets, spaces, "right") - 1
        run_starts = np.flatnonzero(
            (np.diff(spaces, prepend=-2) > 1) | ragged.run_start_mask(text_indices)
        )
        return (
            spaces[run_starts],
            np.diff(run_starts, append=len(spaces)),
            text_indices[run_starts],
        )


class NormalizationTrie:
    """A model's compiled normalisation rules: a double-array trie (Aoe, 1989) followed by the replacements.

    Each entry in ``symbols`` adds an identity rule that takes precedence over the compiled rules.
    """

    def __init__(self, compiled: bytes, symbols: Sequence[bytes] = ()):
        self._symbols = pa.array(symbols, pa.binary())
        # Treat a missing map as an empty trie with one empty replacement.
        compiled = compiled or bytes(5)
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        # Each unit packs its incoming byte label, an end-of-rule flag and the offset to its children.
        # A rule is stored as a child with the top bit set, whose value is the offset of its replacement.
        self._labels = units & 0x800000FF
        self._ends_rule = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_size)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the starts, lengths and replacements of the leftmost-longest rule matches in each text."""
        longest = np.zeros(len(data), np.int64)
        rules = np.zeros(len(data), np.int64)
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = 0
        length = 0
        while len(starts) and len(self._labels):
            nodes = self._children[nodes] ^ data[starts + length]
            label_matches = self._labels[nodes] == data[starts + length]
            starts = starts[label_matches]
            nodes = nodes[label_matches]
            length = length + 1
            is_terminal = self._ends_rule[nodes]
            longest[starts[is_terminal]], rules[starts[is_terminal]] = (
                length,
                self._values[self._children[nodes[is_terminal]]],
            )
            can_extend = is_interior[starts + length]
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        symbol_lengths = self._symbol_lengths(data, is_interior)
        longest = np.where(symbol_lengths > 0, symbol_lengths, longest)
        starts = np.flatnonzero(longest)
        starts = starts[
            _reachable_from_first(np.searchsorted(starts, starts + longest[starts]))
        ]
        sizes = (
            self._terminators[np.searchsorted(self._terminators, rules[starts])]
            - rules[starts]
        )
        replacements = ragged.to_binary_array(
            self._replacements[ragged.concat_ranges(rules[starts], sizes)],
            ragged.lengths_to_offsets(sizes),
        )
        originals = ragged.to_binary_array(
            data[ragged.concat_ranges(starts, symbol_lengths[starts])],
            ragged.lengths_to_offsets(symbol_lengths[starts]),
        )
        return (
            starts,
            longest[starts],
            pc.if_else(symbol_lengths[starts] > 0, originals, replacements),
        )

    def _symbol_lengths(self, data: np.ndarray, is_interior: np.ndarray) -> np.ndarray:
        """Return the length of the longest symbol starting at each byte without crossing a text boundary."""
        longest, length = np.zeros(len(data), np.int32), 0
        starts = np.arange(len(data) if len(self._symbols) else 0)
        while len(starts):
            length += 1
            window_bytes = sliding_window_view(data, length)[starts].ravel()
            candidates = ragged.to_binary_array(
                window_bytes, length * np.arange(len(starts) + 1)
            )
            longest[starts[np.asarray(pc.is_in(candidates, self._symbols))]] = length
            is_prefix = np.asarray(
                pc.is_in(candidates, pc.binary_slice(self._symbols, 0, length))
            )
            starts = starts[is_prefix & is_interior[starts + length]]
        return longest


def _reachable_from_first(successors: np.ndarray) -> np.ndarray:
    """Return a mask of the items reachable from the first one, computed by pointer doubling."""
    jumps = np.append(successors, len(successors))
    reached = np.arange(len(jumps)) == 0
    while not reached[-1]:
        reached[jumps[reached]] = True
        jumps = jumps[jumps]
    return reached[:-1]


class SentencePieceEncoder:
    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._rules = (
            NormalizationTrie(model.character_map, model.symbols)
            if model.character_map or model.symbols
            else None
        )
        if model.merges:
            self._merger, self._memory = PairMerger(**model.merges), WordTokenCache(
                self._split
            )
        else:
            self._library = sentencepiece.SentencePieceProcessor(
                model_proto=model.serialized + _IDENTITY_NORMALIZER_SPEC
            )
        self._unknown_id = np.argmax(model.kinds == UNKNOWN)
        self._normal_ids = np.flatnonzero(model.kinds == NORMAL).astype(np.int32)
        self._byte_ids = np.full(256, self._unknown_id, np.int32)
        if model.byte_fallback:
            byte_piece_ids = np.flatnonzero(model.kinds == BYTE)
            self._byte_ids[
                ragged.to_flat_bytes(model.surfaces.take(byte_piece_ids))[0]
            ] = byte_piece_ids
        self._sizes = np.where(
            np.isin(model.kinds, TEXT_PIECE_TYPES), pc.binary_length(model.surfaces), 1
        )

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return flat arrays of token ids, span starts and span ends within each text, plus per-text offsets."""
        data, text_offsets = ragged.to_flat_bytes(texts)
        normalized = self.normalize(data, text_offsets)
        ids, offsets = self.ids(normalized)
        positions = ragged.lengths_to_offsets(self._sizes[ids])[:-1]
        if not self._model.byte_fallback:
            is_start = ragged.run_start_mask(ids) | (ids != self._unknown_id)
            is_start[offsets[offsets < len(ids)]] = True
            ids = ids[is_start]
            positions = positions[is_start]
            offsets = ragged.lengths_to_offsets(is_start)[offsets]

        starts = normalized.sources[positions]
        counts = np.diff(offsets)
        ends = np.roll(starts, -1)
        ends[offsets[1:][counts > 0] - 1] = normalized.limits[counts > 0]
        text_starts = np.repeat(text_offsets[:-1].astype(np.int32), counts)
        return ids, starts - text_starts, ends - text_starts, offsets

    def ids(self, normalized: AlignedText) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise normalised texts into flat ids and per-text offsets. Unknown input gets one id per byte."""
        data = normalized.data
        offsets = normalized.offsets
        if self._model.merges:
            return self._memory.tokens(
                data, self._merger.word_starts(data, offsets), offsets
            )
        id_lists = pa.array(
            map(self._split_whole, ragged.to_binary_array(data, offsets).to_pylist()),
            pa.list_(pa.int32()),
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def normalize(self, data: np.ndarray, offsets: np.ndarray) -> AlignedText:
        """Apply the model's normalisation, using plain spaces instead of its space marker."""
        text = AlignedText.unchanged(data, offsets)
        is_space = data == _SPACE
        if self._rules:
            starts, lengths, replacements = self._rules.matches(data, offsets)
            text = text.replace(starts, lengths, replacements)
            is_space[ragged.concat_ranges(starts, lengths)] = np.repeat(
                pc.equal(replacements, b" "), lengths
            )
        if len(invalid := ragged.find_invalid_utf8(data, offsets)):
            text = text.replace(
                np.searchsorted(text.sources, invalid), 1, _REPLACEMENT_CHAR_BYTES
            )
        continuations = np.flatnonzero(text.data & 0xC0 == 0x80)
        char_starts = np.maximum.accumulate(
            np.where(np.diff(continuations, prepend=-2) > 1, continuations - 1, 0)
        )
        text.sources[continuations] = text.sources[char_starts]

        if self._model.squeezes_spaces:
            text = _strip_trailing_spaces(_unescape_spaces(_collapse_spaces(text)))
            non_empty = np.diff(text.offsets) > 0
            non_spaces = np.flatnonzero(~is_space)
            source_starts = non_spaces[
                np.searchsorted(non_spaces, offsets[:-1][non_empty])
            ]
        else:
            text = _unescape_spaces(text)
            non_empty = np.diff(offsets) > 0
            source_starts = offsets[:-1][non_empty]
        if not self._model.adds_space:
            return text
        if not self._model.space_follows:
            return _prepend_space(text, non_empty, source_starts)
        # The dummy suffix is added after spaces are collapsed, so it remains even if the rules deleted everything else.
        not_blank = np.diff(ragged.lengths_to_offsets(~is_space)[offsets]) > 0
        return _append_space(
            text, not_blank if self._model.squeezes_spaces else non_empty
        )

    def _split_whole(self, text: bytes) -> np.ndarray:
        ids = np.array(self._library.encode(text), np.int32)
        if not len(unknown := np.flatnonzero(ids == self._unknown_id)):
            return ids
        pieces = self._library.encode(text.decode(), out_type=str)
        repeats = np.ones(len(ids), np.int64)
        repeats[unknown] = [len(pieces[i].encode()) for i in unknown]
        return np.repeat(ids, repeats)

    def _split(self, words: pa.Array) -> pa.Array:
        symbols, bounds, offsets = self._merger.merge(words)
        is_unknown = symbols >= len(self._normal_ids)
        counts = np.where(is_unknown, np.diff(bounds), 1)
        ids = np.repeat(self._normal_ids.take(symbols, mode="clip"), counts)
        unknown_bytes = ragged.to_flat_bytes(words)[0][
            ragged.concat_ranges(bounds[:-1][is_unknown], counts[is_unknown])
        ]
        ids[np.repeat(is_unknown, counts)] = self._byte_ids[unknown_bytes]
        return ragged.to_list_array(ids, ragged.lengths_to_offsets(counts)[offsets])


def _collapse_spaces(text: AlignedText) -> AlignedText:
    """Strip leading spaces and reduce every other run to the spaces produced by its first character or rule."""
    starts, lengths, text_indices = text.space_runs()
    spaces = ragged.concat_ranges(starts, lengths)
    sources_to_keep = np.where(
        starts == text.offsets[text_indices], -1, text.sources[starts]
    )
    return text.replace(
        spaces[text.sources[spaces] != np.repeat(sources_to_keep, lengths)], 1, b""
    )


def _strip_trailing_spaces(text: AlignedText) -> AlignedText:
    starts, lengths, text_indices = text.space_runs()
    is_trailing = starts + lengths == text.offsets[text_indices + 1]
    limits = text.limits.copy()
    limits[text_indices[is_trailing]] = text.sources[starts[is_trailing]]
    return text.replace(starts[is_trailing], lengths[is_trailing], b"")._replace(
        limits=limits
    )


def _unescape_spaces(text: AlignedText) -> AlignedText:
    first, second, third = SPACE_MARKER.encode()
    starts = np.flatnonzero(text.data == first)
    return text.replace(
        starts[(text.data[starts + 1] == second) & (text.data[starts + 2] == third)],
        3,
        b" ",
    )


def _prepend_space(
    text: AlignedText, mask: np.ndarray, source_starts: np.ndarray
) -> AlignedText:
    starts = text.offsets[:-1][mask]
    data = np.insert(text.data, starts, _SPACE)
    sources = np.insert(text.sources, starts, source_starts)
    return AlignedText(
        data, text.offsets + ragged.lengths_to_offsets(mask), sources, text.limits
    )


def _append_space(text: AlignedText, mask: np.ndarray) -> AlignedText:
    ends = text.offsets[1:][mask]
    data = np.insert(text.data, ends, _SPACE)
    sources = np.insert(text.sources, ends, text.limits[mask])
    return AlignedText(
        data, text.offsets + ragged.lengths_to_offsets(mask), sources, text.limits
    )


class SentencePieceDecoder:
    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._rules = (
            NormalizationTrie(model.decoding_map) if model.decoding_map else None
        )
        has_leading_space = pc.and_(
            pc.starts_with(model.surfaces, " "), np.isin(model.kinds, TEXT_PIECE_TYPES)
        )
        should_strip = pc.and_(
            has_leading_space, model.adds_space or model.squeezes_spaces
        )
        initial_surfaces = pc.if_else(
            should_strip,
            pc.binary_replace_slice(model.surfaces, 0, 1, ""),
            model.surfaces,
        )
        # Lookup table of every piece's mid-text surface form, followed by every piece's start-of-text form.
        self._surfaces = pa.concat_arrays([model.surfaces, initial_surfaces])
        self._sizes = pc.binary_length(
            initial_surfaces if model.squeezes_spaces else model.surfaces
        ).to_numpy()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._model.kinds)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < vocab_size),
            ids,
            np.argmax(self._model.kinds == UNKNOWN),
        )
        offsets = ragged.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        is_visible = self._sizes[ids] > 0
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        prefix_ends = np.minimum(
            visible_indices[np.searchsorted(visible_indices, offsets[:-1])] + 1,
            offsets[1:],
        )
        ids[
            ragged.concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])
        ] += vocab_size

        data, bounds = ragged.to_flat_bytes(self._surfaces.take(ids))
        # Byte pieces only form a character when adjacent; even a piece with no output separates them.
        invalid = ragged.find_invalid_utf8(
            data, np.union1d(bounds[offsets], bounds[:-1][~is_visible])
        )
        text = AlignedText.unchanged(data, bounds[offsets]).replace(
            invalid, 1, _REPLACEMENT_CHAR_BYTES
        )
        if self._rules:
            text = text.replace(*self._rules.matches(text.data, text.offsets))
        return ragged.to_binary_array(text.data, text.offsets).view(pa.string())


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn texts into SentencePiece ids with byte spans, or ids into texts."
    )
    parser.add_argument("direction", choices=["encode", "decode"])
    parser.add_argument(
        "table", help="Parquet table with doc_id, and text to encode or ids to decode"
    )
    parser.add_argument("model", help="file of a SentencePiece model")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--add-begin", action="store_true", help="start each text with the begin id"
    )
    parser.add_argument(
        "--add-end", action="store_true", help="close each text with the end id"
    )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("pieces")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    df = ensure_parallelism(spark.read.parquet(args.table))
    codec = SentencePieceCodec(spark, args.model)
    if args.direction == "encode":
        codec.encode(df, args.add_begin, args.add_end).write.parquet(args.output)
    else:
        df.select("doc_id", codec.decoded("ids").alias("text")).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
