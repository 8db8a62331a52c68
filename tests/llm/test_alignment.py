"""Test token alignment against both tokenizer libraries and a byte-by-byte reference implementation."""

import hashlib
import json
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from notetriage.errors import ConfigurationError
from notetriage.llm import alignment
from notetriage.llm.alignment import (
    BYTE_TOKENIZER_FILE,
    TokenAligner,
    LinkStatistics,
    align,
    parse_byte_vocabulary,
    find_last_aligned_tokens,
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

FRAGMENTS = [
    *EDGE_CASE_FRAGMENTS,
    "<|endoftext|>",
    "'s",
    "'ll",
    " don't",
    "\xa0",
    " \u2003",
    " \x85",
    " \x1c",
    " слово",
    " \n",
    "…",
]


def files():
    return tokenizer_file(BYTE_TOKENIZER_FILE), tokenizer_file(SENTENCEPIECE_MODEL_FILE)


@cache
def libraries():
    tokenizer_a = tokenizers.Tokenizer.from_file(files()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(model_file=files()[1])


def tokenize_and_align(text):
    """Return the token ids from both tokenizers and the index pairs of tokens that overlap by at least one byte."""
    tokenizer_a, tokenizer_b = libraries()
    if not text or "▁" in text:
        return [], [], []
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    b_sizes = [
        (
            1
            if tokenizer_b.is_byte(n)
            else len(tokenizer_b.id_to_piece(n).replace("▁", " ").encode())
        )
        for n in b_ids
    ]
    byte_to_token = (
        [i for i, size in enumerate(sizes) for _ in range(size)]
        for sizes in (map(len, a_encoding.tokens), b_sizes)
    )
    return a_encoding.ids, b_ids, sorted(set(zip(*byte_to_token, strict=True)))


def compute_alignment_stats(rows):
    aligned = [(doc_id, *tokenize_and_align(text)) for doc_id, text, *_ in rows]
    counts = Counter(
        pair for _, a, b, links in aligned for pair in {(a[i], b[j]) for i, j in links}
    )
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    documents = []
    for doc_id, a, b, links in aligned:
        groups = []
        for i, j in links:
            if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][i], groups[-1][1][j] = str(a[i]), str(b[j])
        serialized = ";".join(
            "|".join(",".join(side.values()) for side in group) for group in groups
        )
        n_best = sum(counts[a[i], b[j]] == max_counts[a[i]] for i, j in links)
        total = sum(counts[a[i], b[j]] for i, j in links)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        documents.append(
            (
                doc_id,
                len(a),
                len(b),
                len(groups),
                len(links),
                n_best,
                total,
                serialized and digest,
            )
        )
    return documents, [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]


@pytest.fixture(scope="module")
def aligner():
    model_a, model_b = map(read_tokenizer, files())
    return TokenAligner(parse_byte_vocabulary(model_a), vars(piece_model(model_b)))


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "ab"]),
            st.sampled_from([1, 1, 2, 5, 63, 64, 200]),
        ),
        max_size=12,
    )
)
def test_finds_last_aligned_token_for_every_token(runs):
    boundaries = [sides for sides, length in runs for _ in range(length)] + ["ab"]
    a_ends, b_ends = (
        [pos + 1 for pos, sides in enumerate(boundaries) if side in sides]
        for side in "ab"
    )
    b_prefix_counts = [0, *accumulate("b" in sides for sides in boundaries)]
    assert find_last_aligned_tokens(np.array(a_ends), np.array(b_ends)).tolist() == [
        b_prefix_counts[end - 1] for end in a_ends
    ]


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=8).map(
            "".join
        ),
        max_size=5,
    )
)
def test_batch_alignment_matches_reference_tokenizers(aligner, texts):
    for text, actual in zip(
        texts, aligner.align(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        b_ranges = enumerate(zip(actual["first_b"], actual["last_b"]))
        links = [
            (i, j) for i, (first, last) in b_ranges for j in range(first, last + 1)
        ]
        assert (actual["a_ids"], actual["b_ids"], links) == tokenize_and_align(text)


def test_invalid_utf8_yields_no_tokens(aligner):
    # The malformed text is synthetic.
    assert aligner.align(pa.array([b"a \xff b", b"a"])).field("a_ids").to_pylist() == [
        [],
        [257],
    ]


def test_link_statistics_match_reference_on_edge_cases(docs, rows):
    expected_docs, expected_pairs = compute_alignment_stats(rows)
    stats = LinkStatistics(align(docs, *files()))
    assert bag(stats.by_pair()) == bag(expected_pairs)
    assert (
        bag(stats.by_document())
        == bag(stats.by_document(len(expected_pairs) // 2))
        == bag(expected_docs)
    )


def test_report_matches_reference(spark, corpus_dir):
    texts = [
        None,
        "",
        *FRAGMENTS,
        "In 2024 the theory didn't hold.",
        "In 2025 it did, in 2024 not.",
    ]
    report_df = alignment.aligned_documents(
        spark, corpus_dir(documents={"doc_id": range(len(texts)), "text": texts})
    )
    assert bag(report_df) == bag(compute_alignment_stats(enumerate(texts))[0])
    assert {dtype for _, dtype in report_df.drop("groups_sha256").dtypes} == {"bigint"}


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(frame, texts):
    stats = LinkStatistics(align(frame(texts, "doc_id long, text string"), *files()))
    assert (bag(stats.by_document()), stats.by_pair().collect()) == (
        bag(compute_alignment_stats(texts)[0]),
        [],
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ConfigurationError):
        parse_byte_vocabulary(
            json.dumps({"pre_tokenizer": {"type": "Whitespace"}}).encode()
        )
