"""Tests for the per-note text expressions and selection filters."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from notetriage.functions import tokens
from notetriage.functions.text import (
    has_keyword,
    join_matching_sentences,
    normalize,
    sentences,
)
from notetriage.operators import selection
from notetriage.settings import (
    EXTRACT_KEYWORDS,
    SENTENCE_ABBREVIATIONS,
    SERVING_KEYWORDS,
    TRAINING_KEYWORDS,
    Keywords,
    build_clinical_stop_words,
)


@pytest.fixture(scope="module")
def evaluate(frame):
    def run(column_fn, texts):
        df = frame([(text,) for text in texts], "text string")
        return dict(df.select("text", column_fn(F.col("text"))).collect())

    return run


def generate_random_strings(fragments):
    rng = random.Random(3)
    return {"".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(4_000)}


def test_extract_keywords_require_ascii_spaces_around_rt(evaluate):
    matching = ["Prior IRRADIATION", "RT", "rt done", "had rt", "had rt twice"]
    non_matching = [
        "radio therapy",
        "had RT.",
        "(RT)",
        "heart",
        "had rt\n",
        "had\xa0rt",
        "radıation",
        "",
    ]
    expected = {
        **dict.fromkeys(matching, True),
        **dict.fromkeys(non_matching, False),
        None: None,
    }
    assert (
        evaluate(lambda text: has_keyword(text, EXTRACT_KEYWORDS), expected) == expected
    )


def test_keywords_match_literally_and_support_unicode(evaluate):
    rule = Keywords(anywhere=("c++", "Лучев", "k"), whole_words=("a.b",))
    matching = ["C++", "ЛУЧЕВАЯ", "\N{KELVIN SIGN}", "(A.B)"]
    non_matching = ["cc", "axb", "𝒜a.b"]
    expected = {**dict.fromkeys(matching, True), **dict.fromkeys(non_matching, False)}
    assert evaluate(lambda text: has_keyword(text, rule), expected) == expected
    assert evaluate(lambda text: has_keyword(text, Keywords()), ["rt"]) == {"rt": False}


def test_sentences_match_reference_implementation(evaluate):
    def split_sentences(text):
        segments = [""]
        for word, whitespace in re.findall(r"(\S+)(\s*)", text):
            segments[-1] += word + whitespace
            if word[-1] in ".!?" and word.lower() not in SENTENCE_ABBREVIATIONS:
                segments.append("")
        return [segment.strip() for segment in segments if segment]

    texts = generate_random_strings(["Dr", "MRS", "e.g", *'x3🙂..!?  \n\xa0\x1f"'])
    assert evaluate(sentences, texts) == {text: split_sentences(text) for text in texts}


def test_long_sentence_does_not_cause_stack_overflow(evaluate):
    text = "Dr. Ode 1.5 " * 50_000 + "end"
    assert evaluate(sentences, [text]) == {text: [text]}


@pytest.mark.parametrize(
    ("rule", "kept"),
    [(SERVING_KEYWORDS, "Heart fine. Had RT."), (TRAINING_KEYWORDS, "")],
)
def test_matching_sentences_depend_on_keyword_list(evaluate, rule, kept):
    expected = {"Heart fine. Knee sore.\nHad RT.": kept, None: None}
    actual = evaluate(
        lambda text: join_matching_sentences(sentences(text), rule), expected
    )
    assert actual == expected


def test_normalize_strips_punctuation_before_masking_numbers(evaluate):
    expected = {
        "BP 120/80, 37.5C": "bp <num> <num>c",
        "A 6-week X-ray and/or café": "a <num>-week x-ray andor caf",
        " it’s it's\r\n<３> ": " its it's\r\n ",
        None: None,
    }
    assert evaluate(normalize, expected) == expected


def test_normalize_uses_python_whitespace_definition(evaluate):
    non_token_chars = "".join(
        chr(code)
        for code in range(0xD800)
        if not re.match("[a-z0-9'-]", chr(code).lower())
    )
    assert evaluate(normalize, [non_token_chars]) == {
        non_token_chars: "".join(filter(str.isspace, non_token_chars))
    }


def test_word_tokens_match_reference_implementation(evaluate):
    def tokenize(text):
        parts = []
        for word in re.sub("[<>]|--", r" \g<0> ", text).split():
            clitic = next(
                (c for c in tokens.CLITICS if word.endswith(c) and word != c), None
            )
            parts += [word.removesuffix(clitic), clitic] if clitic else [word]
        fused_word_splits = {"".join(pair): pair for pair in tokens.FUSED_WORDS}
        return [
            token for part in parts for token in fused_word_splits.get(part, [part])
        ]

    texts = generate_random_strings(
        ["did", "n't", "'", "s", "ll", "cannot", "gonna", *"--", "<num>", *"  \nÉ"]
    )
    assert tokenize("didn't take <num>mg") == [
        "did",
        "n't",
        "take",
        "<",
        "num",
        ">",
        "mg",
    ]
    assert evaluate(tokens.word_tokens, texts) == {
        text: tokenize(text) for text in texts
    }


def test_remove_stop_words_preserves_negations_and_duplicates(evaluate):
    stop_words = build_clinical_stop_words(["the", "has", "no"])
    expected = {"the patient has no pain no rash": ["no", "pain", "no", "rash"]}
    actual = evaluate(
        lambda text: tokens.remove_stop_words(tokens.word_tokens(text), stop_words),
        expected,
    )
    assert actual == expected


def test_date_filters_handle_day_boundaries(frame):
    end_of_day = (23, 59, 59, 999_999)
    datetime_parts = [
        (23, *end_of_day),
        (24,),
        (29, *end_of_day),
        (30,),
        (30, *end_of_day),
        (31,),
    ]
    timestamps = [*(datetime(2024, 1, *parts) for parts in datetime_parts), None]
    notes_df = frame(
        [(n, timestamp, timestamp) for n, timestamp in enumerate(timestamps)],
        "n int, doc_date timestamp_ntz, revision_date timestamp_ntz",
    )
    run_date = date(2024, 1, 31)
    assert [
        row.n
        for row in selection.filter_created_yesterday(notes_df, run_date).collect()
    ] == [3, 4]
    assert [
        row.n for row in selection.filter_recently_revised(notes_df, run_date).collect()
    ] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("known", "left"), [([2, 2, None], [1, 1, 0]), ([2, 0], [1, 1, None])]
)
def test_filter_unregistered_uses_null_safe_id_matching(frame, known, left):
    notes_df, registry_df = (
        frame([(doc_id,) for doc_id in ids], "doc_id long")
        for ids in ([1, 1, 2, 0, None], known)
    )
    actual = [
        row.doc_id
        for row in selection.filter_unregistered(notes_df, registry_df).collect()
    ]
    assert sorted(actual, key=str) == sorted(left, key=str)
