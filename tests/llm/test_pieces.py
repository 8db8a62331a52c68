"""Test token ids, spans and decoded text against the sentencepiece library."""

import hashlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.llm import vocabularies
from notetriage.llm.pieces import (
    SentencePieceCodec,
    SentencePieceDecoder,
    SentencePieceEncoder,
    round_trips,
)
from notetriage.llm.vocabularies import (
    SENTENCEPIECE_MODEL_FILE,
    piece_model,
    read_tokenizer,
    tokenizer_file,
)
from tests.llm.brute_force import bag
from tests.llm.test_token_counts import EDGE_CASE_FRAGMENTS
from tests.test_kernels import deterministic_settings

# Characters that normalization composes, expands, replaces with spaces or deletes.
NORMALIZATION_SENSITIVE_CHARS = [
    *"ﬁ㍿①Ａｶﾞ¨´\u0301\u0323\u0302e\u1100\u1161\u11a8\u3000\xa0\u200b\ufeff\x01ﷺİ"
]
# Synthetic byte sequences that are not valid UTF-8.
INVALID_UTF8 = [b"\xff", b"\xc3", b"\xe2\x96", b"\x80", b"\xed\xa0\x80"]

fragments = (
    st.sampled_from(EDGE_CASE_FRAGMENTS + NORMALIZATION_SENSITIVE_CHARS * 2)
    | st.text(max_size=4)
).map(str.encode) | st.sampled_from(INVALID_UTF8)
batches = st.lists(st.lists(fragments, max_size=8).map(b"".join), max_size=5)


def field(field_number, value):
    """Serialize a protobuf field. Appending it to a serialized model overrides the existing value."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def rules(name):
    return field(
        2,
        (
            Path(sentencepiece.__file__).parent / "package_data" / f"{name}.bin"
        ).read_bytes(),
    )


NORMALIZERS = {
    "as published": lambda: b"",
    "composing and squeezing": lambda: rules("nmt_nfkc") + field(4, 1),
    "folding and deleting": lambda: rules("nmt_nfkc_cf"),
    "squeezing without a first space": lambda: field(3, 0) + field(4, 1),
    "bare": lambda: field(3, 0),
}


@cache
def variant(name):
    serialized = read_tokenizer(tokenizer_file(SENTENCEPIECE_MODEL_FILE)) + field(
        3, NORMALIZERS[name]()
    )
    model = piece_model(serialized)
    return (
        sentencepiece.SentencePieceProcessor(model_proto=serialized),
        SentencePieceEncoder(model),
        SentencePieceDecoder(model),
    )


def encode_with_sentencepiece(processor, text):
    """Return ``(id, start, end)`` for each token, using sentencepiece's own pieces and normalization offsets."""
    _, source_offsets = processor.normalize(text, with_offsets=True)
    tokens, position = [], 0
    for token_id in processor.encode(text):
        start = position
        position = position + (
            1
            if processor.is_byte(token_id)
            else len(processor.id_to_piece(token_id).encode())
        )
        tokens.append((token_id, source_offsets[start], source_offsets[position]))
    return tokens


@pytest.fixture(scope="module")
def codec(spark):
    return SentencePieceCodec(spark, tokenizer_file(SENTENCEPIECE_MODEL_FILE))


@pytest.mark.parametrize("name", NORMALIZERS)
@deterministic_settings
@given(batches)
def test_ids_and_spans_match_sentencepiece_for_each_normalizer(name, texts):
    processor, encoder, _ = variant(name)
    *columns, offsets = encoder.encode(pa.array(texts, pa.binary()))
    actual = [
        list(zip(*(column[start:end].tolist() for column in columns)))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [encode_with_sentencepiece(processor, text) for text in texts]


@pytest.mark.parametrize("name", NORMALIZERS)
@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 172, 198, 229, 259, 264, 28705])
            | st.integers(0, 31999)
        )
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(name, id_lists):
    processor, _, decoder = variant(name)
    assert decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        processor.decode(ids) for ids in id_lists
    ]


def test_spans_map_back_to_unnormalized_text():
    processor, encoder, _ = variant("composing and squeezing")
    text = "  ﬁne   cafe\u0301 ".encode()
    ids, starts, ends, _ = encoder.encode(pa.array([text]))
    assert processor.id_to_piece(ids.tolist()) == ["▁fine", "▁café"]
    assert [text[start:end].decode() for start, end in zip(starts, ends)] == [
        "ﬁne",
        "   cafe\u0301",
    ]


def test_consecutive_unknown_characters_form_one_token_without_byte_fallback():
    encoder = SentencePieceEncoder(
        piece_model(
            read_tokenizer(tokenizer_file(SENTENCEPIECE_MODEL_FILE))
            + field(2, field(35, 0))
        )
    )
    ids, starts, ends, offsets = encoder.encode(pa.array(["a\U0010ffff\n a", "\n"]))
    assert list(zip(ids, starts, ends)) == [
        (264, 0, 1),
        (0, 1, 6),
        (264, 6, 8),
        (28705, 0, 0),
        (0, 0, 1),
    ]
    assert offsets.tolist() == [0, 3, 5]


def test_word_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 40)
    processor, encoder, _ = variant("as published")
    for text in ("one two", "two three", "three four five six", "one six", "six"):
        assert encoder.encode(pa.array([text]))[0].tolist() == processor.encode(text)


def test_codec_round_trips_edge_case_rows(codec, docs, rows):
    processor = variant("as published")[0]
    expected = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        tokens = [
            (1, 0, 0),
            *encode_with_sentencepiece(processor, data),
            (2, len(data), len(data)),
        ]
        expected.append((doc_id, *zip(*tokens), text or ""))
    encoded_df = codec.encode(docs, add_begin=True, add_end=True)
    assert bag(encoded_df.withColumn("text", codec.decoded("ids"))) == bag(expected)


def test_round_trip_report_matches_sentencepiece(spark, corpus_dir):
    processor = variant("as published")[0]
    texts = [None, "", *EDGE_CASE_FRAGMENTS, " ".join(NORMALIZATION_SENSITIVE_CHARS)]

    def build_expected_row(doc_id, text):
        ids = processor.encode(text, add_eos=True)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), processor.decode(ids))
        )
        return doc_id, len(ids), *digests, len(text.encode())

    report_df = round_trips(
        spark, corpus_dir(documents={"doc_id": range(len(texts)), "text": texts})
    )
    assert bag(report_df) == bag(
        [build_expected_row(doc_id, text or "") for doc_id, text in enumerate(texts)]
    )


def test_handles_invalid_utf8_and_invalid_ids(codec, frame):
    invalid_utf8_df = frame(
        [(1, b"a\xff\xfeb")], "doc_id long, text binary"
    ).withColumn("text", F.col("text").cast("string"))
    assert codec.encode(invalid_utf8_df).select(
        codec.decoded("ids"), F.array_max("ends")
    ).collect() == [("a��b", 4)]
    ids_df = frame([(None,), ([],), ([264, None, -1, 32000],)], "ids array<long>")
    assert [text for (text,) in ids_df.select(codec.decoded("ids")).collect()] == [
        "",
        "",
        "a" + " ⁇ " * 3,
    ]


def test_handles_empty_input_and_rejects_non_bpe_model(codec, no_docs):
    assert codec.encode(no_docs).select(codec.decoded("ids")).collect() == []
    with pytest.raises(ConfigurationError):
        piece_model(
            read_tokenizer(tokenizer_file(SENTENCEPIECE_MODEL_FILE))
            + field(2, field(3, 1))
        )
