"""Shared utilities for token operators: tokenizer file loading and a word-level tokenization cache."""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from notetriage.errors import ConfigurationError, MissingInputError
from notetriage.llm import ragged
from notetriage.llm.merging import build_merge_tables

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# The symbol SentencePiece uses to escape spaces.
SPACE_MARKER = "▁"
# Piece type enum values, as defined by the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# Piece types that decode to their literal text.
TEXT_PIECE_TYPES = (NORMAL, USER_DEFINED, UNUSED)

# Field numbers to read from each protobuf message in a SentencePiece model.
_MODEL_FIELDS = {
    1: "pieces",
    2: "trainer_spec",
    3: "normalizer_spec",
    5: "denormalizer_spec",
}
_PIECE_FIELDS = {1: "piece", 2: "score", 3: "type"}
_TRAINER_FIELDS = {
    3: "model_type",
    24: "treat_whitespace_as_suffix",
    35: "byte_fallback",
    44: "unk_surface",
    46: "bos_piece",
    47: "eos_piece",
}
_WHITESPACE_OPTION_FIELDS = {
    3: "add_dummy_prefix",
    4: "remove_extra_whitespaces",
    5: "escape_whitespaces",
}
_NORMALIZER_FIELDS = {2: "precompiled_charsmap", **_WHITESPACE_OPTION_FIELDS}
_BPE, _WHOLE_WORDS = 2, 3

_REMEMBERED_BYTES = 32 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file on the driver. Executors are sent the parts they need."""
    if not os.path.isfile(path):
        raise MissingInputError(f"There is no tokenizer model at {path}")
    with open(path, "rb") as file:
        return file.read()


@dataclass(frozen=True, eq=False)
class SentencePieceModel:
    """A parsed SentencePiece model. ``vars(model)`` is plain data that can be broadcast."""

    # Each piece's surface bytes (with spaces unescaped) and type, indexed by piece ID.
    surfaces: pa.Array
    kinds: np.ndarray
    # Arguments for ``PairMerger``, whose first symbols are the normal pieces in ID order.
    merges: dict | None
    # Models other than plain BPE have no ``merges`` and keep the serialized model instead.
    serialized: bytes | None
    # Normalization rules applied before tokenizing, and denormalization rules applied after decoding.
    character_map: bytes
    decoding_map: bytes
    # User-defined pieces, which normalization must leave unchanged.
    symbols: list[bytes]
    adds_space: bool
    # Whether whitespace is treated as a suffix, so the dummy space is appended rather than prepended.
    space_follows: bool
    squeezes_spaces: bool
    byte_fallback: bool
    begin_id: int | None
    end_id: int | None


def piece_model(serialized: bytes) -> SentencePieceModel:
    """Parse a plain BPE model. Reject models that tokenize differently, e.g. unigram or with user-defined symbols."""
    if (model := any_piece_model(serialized)).merges is None or model.space_follows:
        raise ConfigurationError(
            "Only plain BPE models can be applied by merging pairs"
        )
    return model


@lru_cache(maxsize=2)
def any_piece_model(serialized: bytes) -> SentencePieceModel:
    """Parse a BPE, unigram or character model that escapes spaces as ``SPACE_MARKER``."""
    model_fields = defaultdict(list)
    for name, value in _parse_protobuf_fields(serialized, _MODEL_FIELDS):
        model_fields[name].append(value)
    pieces = [
        dict(_parse_protobuf_fields(piece, _PIECE_FIELDS))
        for piece in model_fields["pieces"]
    ]
    trainer = dict(
        _parse_protobuf_fields(b"".join(model_fields["trainer_spec"]), _TRAINER_FIELDS)
    )
    normalizer = dict(
        _parse_protobuf_fields(
            b"".join(model_fields["normalizer_spec"]), _NORMALIZER_FIELDS
        )
    )
    denormalizer = dict(
        _parse_protobuf_fields(
            b"".join(model_fields["denormalizer_spec"]), _NORMALIZER_FIELDS
        )
    )
    names = [piece["piece"].decode() for piece in pieces]
    piece_types = [piece.get("type", NORMAL) for piece in pieces]
    escapes_spaces = (
        normalizer.get("escape_whitespaces", True) and SPACE_MARKER in names
    )
    user_symbols = [
        name.encode()
        for name, piece_type in zip(names, piece_types)
        if piece_type == USER_DEFINED
    ]
    if not escapes_spaces or any(b" " in symbol for symbol in user_symbols):
        raise ConfigurationError(
            f"The model must write every space as {SPACE_MARKER}, and have that as a piece"
        )
    if trainer.get("model_type") == _WHOLE_WORDS:
        raise ConfigurationError("Models of whole words are not supported")
    decoding_map = denormalizer.get("precompiled_charsmap", b"")
    if decoding_map and any(
        denormalizer.get(option, True) for option in _WHITESPACE_OPTION_FIELDS.values()
    ):
        raise ConfigurationError("The rules for decoding must leave spaces alone")
    is_plain_bpe = trainer.get("model_type") == _BPE and not {
        USER_DEFINED,
        UNUSED,
    } & set(piece_types)

    def decode_piece(name: str, piece_type: int) -> bytes:
        if piece_type in TEXT_PIECE_TYPES:
            return name.replace(SPACE_MARKER, " ").encode()
        if piece_type == BYTE:
            return bytes([int(name.strip("<>"), 16)])
        return (
            trainer.get("unk_surface", " ⁇ ".encode()) if piece_type == UNKNOWN else b""
        )

    surfaces = list(map(decode_piece, names, piece_types))
    normal_ids = [
        index for index, piece_type in enumerate(piece_types) if piece_type == NORMAL
    ]
    scores = [
        struct.unpack("<f", pieces[index].get("score", bytes(4)))[0]
        for index in normal_ids
    ]
    ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
    control_ids = {
        names[index].encode(): index
        for index, piece_type in enumerate(piece_types)
        if piece_type == CONTROL
    }
    return SentencePieceModel(
        surfaces=pa.array(surfaces, pa.binary()),
        kinds=np.array(piece_types, np.int8),
        merges=(
            build_merge_tables(
                {
                    surfaces[index].decode(): rank
                    for index, rank in zip(normal_ids, ranks)
                }
            )
            if is_plain_bpe
            else None
        ),
        serialized=None if is_plain_bpe else serialized,
        character_map=normalizer.get("precompiled_charsmap", b""),
        decoding_map=decoding_map,
        symbols=user_symbols,
        adds_space=bool(normalizer.get("add_dummy_prefix", True)),
        space_follows=bool(trainer.get("treat_whitespace_as_suffix")),
        squeezes_spaces=bool(normalizer.get("remove_extra_whitespaces", True)),
        byte_fallback=bool(trainer.get("byte_fallback")),
        begin_id=control_ids.get(trainer.get("bos_piece", b"<s>")),
        end_id=control_ids.get(trainer.get("eos_piece", b"</s>")),
    )


def _parse_protobuf_fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    """Yield ``(name, value)`` for each protobuf field listed in ``field_names``. Values are ints or bytes."""
    stream = iter(message)

    def read_varint(first_byte: int) -> int:
        return (
            first_byte
            if first_byte < 0x80
            else first_byte & 0x7F | read_varint(next(stream, 0)) << 7
        )

    for first_byte in stream:
        field_number, wire_type = divmod(read_varint(first_byte), 8)
        if wire_type == 0:
            value = read_varint(next(stream, 0))
        elif wire_type in (1, 2, 5):
            value = bytes(
                islice(
                    stream, {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream, 0))
                )
            )
        else:
            raise ConfigurationError("The file is no SentencePiece model")
        if field_number in field_names:
            yield field_names[field_number], value


class WordTokenCache:
    """Tokenizes texts word by word, calling ``tokenize_words`` only on distinct words that are not cached."""

    def __init__(self, tokenize_words: Callable[[pa.Array], pa.Array]):
        self._split = tokenize_words
        self._words = pa.array([], pa.binary())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def tokens(
        self, data: np.ndarray, word_starts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts at ``offsets`` in ``data``, returning flat token IDs and per-text offsets into them."""
        if self._words.nbytes + self._tokens.nbytes > _REMEMBERED_BYTES:
            self._words, self._tokens = self._words[:0], self._tokens[:0]
        words = ragged.to_binary_array(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dictionary_indices[dictionary_indices >= 0]] = np.flatnonzero(
            dictionary_indices >= 0
        )
        if len(uncached_words := words.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._tokens = pa.concat_arrays([self._tokens, self._split(uncached_words)])
        word_tokens = self._tokens.take(cache_indices[words.indices.to_numpy()])
        return (
            word_tokens.values.to_numpy(),
            word_tokens.offsets.to_numpy()[np.searchsorted(word_starts, offsets)],
        )
