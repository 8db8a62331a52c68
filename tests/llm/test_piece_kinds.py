"""Other kinds of model, user-defined pieces and rules for decoding, against the sentencepiece library.

The models are made up for the tests: the published one with fields overridden, and a tiny one by hand.
"""

import struct
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from notetriage.errors import ConfigurationError
from notetriage.llm.alignment import BYTE_TOKENIZER_FILE, align
from notetriage.llm.pieces import (
    SentencePieceCodec,
    SentencePieceDecoder,
    SentencePieceEncoder,
)
from notetriage.llm.vocabularies import (
    CONTROL,
    NORMAL,
    SENTENCEPIECE_MODEL_FILE,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    any_piece_model,
    piece_model,
    read_tokenizer,
    tokenizer_file,
)
from tests.llm.brute_force import bag
from tests.llm.test_pieces import field, fragments, rules
from tests.test_kernels import deterministic_settings

UNIGRAM, BPE, WORDS, CHARACTERS = (
    field(2, field(3, model_type)) for model_type in range(1, 5)
)
WHITESPACE_AS_SUFFIX = field(2, field(24, 1))
PRESERVE_WHITESPACE = field(3, 0) + field(4, 0) + field(5, 0)
# Symbols that are prefixes of each other, overlap, span words, or would be rewritten by normalization.
SYMBOLS = [
    "<turn>",
    "<turn>>",
    "n><t",
    "\n\n",
    "\n\n\n",
    "▁of▁the",
    "ﬁＡ",
    "\u0301e",
    "<MASK>",
]


def piece(text, piece_type=NORMAL, score=0.0):
    return field(
        1,
        field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + field(3, piece_type),
    )


def load_published_model():
    return read_tokenizer(tokenizer_file(SENTENCEPIECE_MODEL_FILE))


def symbols():
    return b"".join(piece(symbol, USER_DEFINED) for symbol in SYMBOLS)


def build_tiny_model():
    scores = {
        "▁": -2,
        "a": -3,
        "t": -3,
        "h": -4,
        "e": -3,
        "he": -5,
        "▁the": -4.5,
        "aa": -5.5,
        "▁a": -6,
        "é": -7,
    }
    special_pieces = (
        piece("<unk>", UNKNOWN)
        + piece("<s>", CONTROL)
        + piece("</s>", CONTROL)
        + piece("▁t", UNUSED, -1)
    )
    return special_pieces + b"".join(
        piece(text, score=score) for text, score in scores.items()
    )


MODELS = {
    "unigram": lambda: load_published_model()
    + UNIGRAM
    + field(3, rules("nmt_nfkc") + field(4, 1)),
    "characters": lambda: load_published_model() + CHARACTERS,
    "pairs with symbols": lambda: load_published_model() + symbols(),
    "symbols before rules": lambda: load_published_model()
    + symbols()
    + field(3, rules("nmt_nfkc_cf") + field(4, 1)),
    "unigram without bytes": lambda: build_tiny_model()
    + symbols()
    + UNIGRAM
    + field(3, rules("nmt_nfkc")),
    "pairs with an unused piece": lambda: build_tiny_model() + BPE,
    "spaces after words": lambda: load_published_model() + WHITESPACE_AS_SUFFIX,
    "squeezed spaces after words": lambda: build_tiny_model()
    + UNIGRAM
    + WHITESPACE_AS_SUFFIX
    + field(3, rules("nmt_nfkc")),
    "rules for decoding": lambda: load_published_model()
    + field(5, rules("nmt_nfkc_cf") + PRESERVE_WHITESPACE),
}

parts = fragments | st.sampled_from([*SYMBOLS, " of the", "<tur", "e"]).map(str.encode)


@cache
def variant(name):
    serialized = MODELS[name]()
    model = any_piece_model(serialized)
    return (
        sentencepiece.SentencePieceProcessor(model_proto=serialized),
        SentencePieceEncoder(model),
        SentencePieceDecoder(model),
    )


def encode_with_sentencepiece(processor, text):
    """Return ``(id, start, end)`` for each token. An unknown piece has the length of the text it replaces."""
    _, source_offsets = processor.normalize(text, with_offsets=True)
    tokens, position = [], 0
    for token_id, piece_text in zip(
        processor.encode(text), processor.encode(text, out_type=str), strict=True
    ):
        n_bytes = len(
            piece_text.encode() if isinstance(piece_text, str) else piece_text
        )
        start = position
        position = position + (1 if processor.is_byte(token_id) else n_bytes)
        tokens.append((token_id, source_offsets[start], source_offsets[position]))
    return tokens


@pytest.mark.parametrize("name", MODELS)
@deterministic_settings
@given(st.lists(st.lists(parts, max_size=8).map(b"".join), max_size=4))
def test_encode_and_decode_match_sentencepiece(name, texts):
    processor, encoder, decoder = variant(name)
    *columns, offsets = encoder.encode(pa.array(texts, pa.binary()))
    actual = [
        list(zip(*(column[start:end].tolist() for column in columns)))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [encode_with_sentencepiece(processor, text) for text in texts]
    id_lists = [processor.encode(text) for text in texts]
    assert decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        processor.decode(ids) for ids in id_lists
    ]


def test_user_defined_symbol_skips_normalization_and_never_spans_texts():
    processor, encoder, _ = variant("symbols before rules")
    ids, starts, ends, offsets = encoder.encode(pa.array(["ＡN<MASK>", "<MA", "SK>"]))
    assert list(zip(processor.id_to_piece(ids[:2].tolist()), starts, ends)) == [
        ("▁an", 0, 4),
        ("<MASK>", 4, 10),
    ]
    assert processor.piece_to_id("<MASK>") not in ids[offsets[1] :]


def test_unigram_codec_handles_edge_case_rows(spark, docs, rows, tmp_path):
    (tmp_path / "model").write_bytes(MODELS["unigram without bytes"]())
    processor = variant("unigram without bytes")[0]
    codec = SentencePieceCodec(spark, str(tmp_path / "model"))
    expected = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        ids, *spans = zip(
            *encode_with_sentencepiece(processor, data), (2, len(data), len(data))
        )
        expected.append((doc_id, ids, *spans, processor.decode(list(ids))))
    assert bag(
        codec.encode(docs, add_end=True).withColumn("text", codec.decoded("ids"))
    ) == bag(expected)


def test_align_supports_unigram_model_without_byte_fallback(frame, tmp_path):
    (tmp_path / "model").write_bytes(MODELS["unigram without bytes"]())
    texts_df = frame(
        [(1, "a of the hat"), (2, "a strange one"), (3, None)],
        "doc_id long, text string",
    )
    alignments = dict(
        align(
            texts_df, tokenizer_file(BYTE_TOKENIZER_FILE), str(tmp_path / "model")
        ).collect()
    )
    processor = variant("unigram without bytes")[0]
    assert processor.id_to_piece(alignments[1].b_ids) == [
        "▁",
        "a",
        "▁of▁the",
        "▁",
        "h",
        "a",
        "t",
    ]
    assert (alignments[1].first_b, alignments[1].last_b) == ([0, 2, 2, 3], [1, 2, 2, 6])
    assert alignments[2] == alignments[3] == ([], [], [], [])


@pytest.mark.parametrize("text", ["", "  ", "\x01", " \x01 ", "▁", "a  ", " the\u3000"])
def test_whitespace_suffix_when_normalized_text_is_short_or_empty(text):
    processor, encoder, _ = variant("squeezed spaces after words")
    *columns, _ = encoder.encode(pa.array([text]))
    assert list(zip(*columns)) == encode_with_sentencepiece(processor, text.encode())


def test_alignment_and_per_word_counting_reject_whitespace_as_suffix(no_docs, tmp_path):
    (tmp_path / "model").write_bytes(MODELS["spaces after words"]())
    with pytest.raises(ConfigurationError):
        align(no_docs, tokenizer_file(BYTE_TOKENIZER_FILE), str(tmp_path / "model"))
    with pytest.raises(ConfigurationError):
        piece_model(MODELS["spaces after words"]())


UNSUPPORTED_MODEL_OPTIONS = {
    "whole words": WORDS,
    "unmarked spaces": field(3, field(5, 0)),
    "rules for decoding that add a space": field(5, field(2, b"x")),
    "a plain space in a symbol": piece("a b", USER_DEFINED),
}


@pytest.mark.parametrize("change", UNSUPPORTED_MODEL_OPTIONS)
def test_rejects_unsupported_model_options(change):
    with pytest.raises(ConfigurationError):
        any_piece_model(build_tiny_model() + UNSUPPORTED_MODEL_OPTIONS[change])
