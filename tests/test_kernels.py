"""Test the vectorized kernels against row-by-row reference implementations."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from notetriage.kernels.ngrams import NgramOccurrences
from notetriage.kernels.words import one_edit_corrector, replace_words
from tests import brute_force

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)

texts = st.lists(
    st.none() | st.text("aAbé É’\xa0🙂𝒜1.", max_size=12), min_size=1, max_size=6
)
short_words = st.text("abé", min_size=1, max_size=6)
tokens = st.lists(st.sampled_from(["a", "b", "no", "the"]), max_size=9)
token_lists = st.lists(st.none() | tokens, min_size=1, max_size=5)

MODEL = pa.table(
    {
        "term": ["a", "a b", "no no no"],
        "idf": [1.0, 2.0, 3.5],
        "coefficient": [0.5, -1.0, 2.0],
    }
)


def make_occurrences(notes, max_tokens=5):
    padded = pa.array([["sliced", "off"], *notes], pa.list_(pa.string()))
    return NgramOccurrences(padded[1:], ("the",), max_tokens)


@deterministic_settings
@given(texts)
def test_replace_words_matches_brute_force(batch):
    substitute = {"a": "b a", "é": "", "ab": "X", "𝒜": "script"}.get
    result = replace_words(
        pa.array(["a sliced off", *batch], pa.string())[1:], substitute
    )
    expected = [brute_force.rewrite(text, substitute) for text in batch]
    assert [tuple(row.values()) for row in result.to_pylist()] == expected


@deterministic_settings
@given(
    st.dictionaries(short_words, st.integers(1, 3), max_size=40), st.lists(short_words)
)
def test_corrector_picks_best_word_at_edit_distance_one(lexicon, words):
    correct = one_edit_corrector(lexicon, 4)
    assert list(map(correct, words)) == [
        brute_force.correction(word, lexicon) for word in words
    ]


@deterministic_settings
@given(token_lists, st.integers(1, 5))
def test_term_counts_match_brute_force(notes, max_tokens):
    expected = [
        brute_force.count_ngrams(note or [], ["the"], max_tokens) for note in notes
    ]
    occurrences = make_occurrences(notes, max_tokens)
    assert [
        {e["term"]: e["term_count"] for e in note}
        for note in occurrences.per_note().to_pylist()
    ] == expected
    assert {tuple(row.values()) for row in occurrences.per_term().to_pylist()} == {
        (term, term.count(" ") + 1, total, sum(term in note for note in expected))
        for term, total in sum(expected, Counter()).items()
    }


@deterministic_settings
@given(token_lists)
def test_score_matches_brute_force_and_is_batch_independent(notes):
    for note, totals in zip(
        notes, make_occurrences(notes).totals(MODEL).to_pylist(), strict=True
    ):
        counts = brute_force.count_ngrams(note or [], ["the"], 5)
        weighted_terms = [
            (counts[row["term"]] * row["idf"], row["coefficient"])
            for row in MODEL.to_pylist()
        ]
        l2_norm = math.hypot(*(weight for weight, _ in weighted_terms)) or 1
        assert totals["pull"] == pytest.approx(
            sum(weight * coef for weight, coef in weighted_terms) / l2_norm
        )
        assert totals["n_terms"] == counts.total()
        assert [totals] == make_occurrences([note]).totals(MODEL).to_pylist()
