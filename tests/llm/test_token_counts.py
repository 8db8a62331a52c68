"""Test token counts against the sentencepiece library."""

import base64
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError, MissingInputError
from notetriage.llm import ragged
from notetriage.llm.merging import PairMerger, build_merge_tables
from notetriage.llm.token_counts import (
    TokenCounter,
    count_tokens,
    build_counting_tables,
    token_counts,
)
from notetriage.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, tokenizer_file
from tests.llm import made_up
from tests.llm.brute_force import bag
from tests.test_kernels import deterministic_settings

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 37,
    "▁",
    "\n",
    "\r\n",
    "\t",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "the",
    "ing",
    "12",
    "=" * 9,
]
EDGE_CASE_FRAGMENTS += [
    "ﬁ",
    "é",
    "é",
    "🙂",
    "放射線",
    "\0",
    "�",
    "\U0010ffff",
    "a" * 300,
    " " * 300,
    "international" * 25,
]


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model_file):
    return TokenCounter(**build_counting_tables(Path(model_file).read_bytes()))


@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6), max_size=8
        ).map("".join),
        max_size=5,
    )
)
def test_batch_counts_match_sentencepiece(counter, library, texts):
    assert counter.count(texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_count_tokens_handles_edge_case_rows(docs, rows, model_file, library):
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    expected = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    ]
    assert bag(count_tokens(docs, model_file)) == bag(expected)


def test_count_tokens_handles_invalid_utf8(spark, model_file, library):
    # The invalid UTF-8 input is synthetic.
    invalid_utf8_df = spark.range(1).select(
        F.lit(1).alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert count_tokens(invalid_utf8_df, model_file).collect() == [
        (1, 3, len(library.encode("a�b")))
    ]


def test_handles_empty_input_and_raises_on_missing_model(
    no_docs, model_file, tmp_path, monkeypatch
):
    assert count_tokens(no_docs, model_file).collect() == []
    with pytest.raises(MissingInputError):
        count_tokens(no_docs, tokenizer_file(SENTENCEPIECE_MODEL_FILE, str(tmp_path)))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError):
        tokenizer_file(SENTENCEPIECE_MODEL_FILE)


@deterministic_settings
@given(
    st.dictionaries(
        st.text("ab ", min_size=1, max_size=4),
        st.integers(0, 4),
        min_size=1,
        max_size=30,
    ),
    st.lists(
        st.tuples(st.text("abc ", min_size=1, max_size=3), st.integers(1, 20)),
        min_size=1,
        max_size=5,
    ),
)
def test_pair_merger_matches_sequential_bpe_for_any_vocabulary(ranks, runs):
    text = "".join(unit * repeats for unit, repeats in runs)
    expected = list(text)
    while candidates := [
        (ranks[left + right], index)
        for index, (left, right) in enumerate(pairwise(expected))
        if left + right in ranks
    ]:
        _, index = min(candidates)
        expected[index : index + 2] = [expected[index] + expected[index + 1]]

    merger, (data, offsets) = PairMerger(
        **build_merge_tables(ranks)
    ), ragged.to_flat_bytes(pa.array([text]))
    _, bounds, _ = merger.merge(
        ragged.to_binary_array(
            data, np.append(merger.word_starts(data, offsets), len(data))
        )
    )
    assert [text[start:end] for start, end in pairwise(bounds)] == expected


UNSPACED_TEXT_GENERATORS = {
    "chinese": lambda rng: "".join(
        chr(0x4E00 + rng.randrange(3000)) for _ in range(30_000)
    ),
    "base64": lambda rng: base64.b64encode(rng.randbytes(30_000)).decode(),
    "letters": lambda rng: "".join(
        filter(str.isalpha, made_up.generate_text(rng, 8_000))
    ).lower(),
    "genome": lambda rng: "".join(rng.choices("acgt", k=30_000)),
    "one letter": lambda rng: "a" * 30_001,
    "only spaces": lambda rng: " " * 30_001 + "x",
}


@pytest.mark.parametrize("kind", UNSPACED_TEXT_GENERATORS)
def test_very_long_word_needs_few_merge_steps(counter, library, kind, monkeypatch):
    text = UNSPACED_TEXT_GENERATORS[kind](random.Random(3))
    calls = []
    original_step = PairMerger._step
    monkeypatch.setattr(
        PairMerger, "_step", lambda *args: calls.append(1) or original_step(*args)
    )
    assert counter.count([text]).tolist() == [len(library.encode(text))]
    assert len(calls) < 80


def test_report_flags_documents_exceeding_context_length(spark, corpus_dir, library):
    texts = [" ".join(["the"] * n) for n in (4096, 4097)]
    assert [len(library.encode(text)) for text in texts] == [4096, 4097]
    report_df = token_counts(
        spark, corpus_dir(documents={"doc_id": [1, 2, 3], "text": [*texts, None]})
    )
    assert bag(report_df) == bag(
        [(1, 16383, 4096, False), (2, 16387, 4097, True), (3, 0, 0, False)]
    )
