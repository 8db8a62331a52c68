"""Test matching with a large keyword table against a naive search. All keywords and notes are synthetic."""

import random
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from notetriage.functions.text import normalize
from notetriage.operators.cleaning import Cleaner
from notetriage.operators.selection import filter_by_keywords
from notetriage.operators.terminology import Terminology
from notetriage.settings import Keywords

MAX_KEYWORD_LENGTH = 12


@pytest.fixture(scope="module")
def keywords():
    rng = random.Random(1)
    terms = {"aaa", "aaaa", "b. c", "é🙂", "%_", "c.*"}
    while len(terms) < 100_000:
        terms.add("".join(rng.choices("abcdé ", k=rng.randint(6, MAX_KEYWORD_LENGTH))))
    return terms


@pytest.fixture(scope="module")
def table(spark, keywords, tmp_path_factory):
    path = tmp_path_factory.mktemp("terminology") / "terms.parquet"
    pq.write_table(
        pa.table({"name": [*sorted(keywords), "AAA", "aaa", "", None]}), path
    )
    return spark.read.parquet(str(path))


@pytest.fixture(scope="module")
def notes():
    """Return the test notes, each as a list of sentences."""
    rng = random.Random(2)
    sentences = [
        "".join(["x", *rng.choices("abcdAÉ ", k=rng.randint(0, 25)), "."])
        for _ in range(60)
    ]
    edge_cases = [
        ["AAAAAA.", "None.", "AAAAAA."],
        ["xb.", "Cx."],
        ["É🙂 %_ c.*x."],
        ["a\taa."],
        ["a" * 5000 + "."],
        [],
    ]
    return [
        *edge_cases * 2,
        *(rng.choices(sentences, k=rng.randint(1, 4)) for _ in range(60)),
    ]


def find_keyword_occurrences(text, keywords):
    spans = (
        (pos, pos + n)
        for n in range(1, MAX_KEYWORD_LENGTH + 1)
        for pos in range(len(text) - n + 1)
    )
    return [
        substring
        for start, end in spans
        if (substring := text[start:end].lower()) in keywords
    ]


@pytest.mark.parametrize("max_characters", [10**6, 400_000])
def test_search_matches_brute_force_within_and_above_automaton_limit(
    frame, table, keywords, notes, max_characters, capsys
):
    expected = []
    for sentences in notes:
        if matches := find_keyword_occurrences(
            text := "  ".join(sentences).replace(".  C", ". C"), keywords
        ):
            longest = min(matches, key=lambda keyword: (-len(keyword), keyword))
            key_text = " ".join(
                sentence
                for sentence in sentences
                if find_keyword_occurrences(sentence, keywords)
            )
            expected.append((text, len(set(matches)), len(matches), longest, key_text))
    assert ("xb. Cx.", 1, 1, "b. c", "") in expected and 30 < len(expected) < len(notes)

    texts = [("  ".join(sentences).replace(".  C", ". C"),) for sentences in notes]
    terminology = Terminology(table, max_characters)
    notes_df = frame([*texts, (None,)], "text string").coalesce(1)
    assert Counter((result_df := terminology.search(notes_df)).collect()) == Counter(
        expected
    )
    assert Counter(filter_by_keywords(notes_df, terminology).collect()) == Counter(
        row[:1] for row in expected
    )
    result_df.explain()
    assert ("Exchange" in capsys.readouterr().out) == (max_characters < 10**6)


@pytest.mark.parametrize("max_characters", [10**6, 400_000])
def test_cleaner_keeps_sentences_matching_keywords_or_terminology(
    frame, table, keywords, notes, max_characters
):
    def extract_key_text(sentences):
        return " ".join(
            sentence
            for sentence in sentences
            if find_keyword_occurrences(sentence, keywords) or "None" in sentence
        )

    notes_df = frame(
        [*(("  ".join(note), extract_key_text(note)) for note in notes), (None, None)],
        "text string, wanted string",
    )
    cleaned_df = Cleaner(
        Keywords(("none",)), terminology=Terminology(table, max_characters)
    ).clean(notes_df.coalesce(1))
    assert cleaned_df.columns == ["text", "wanted", "parsed_text"]
    actual, expected = zip(
        *cleaned_df.select("parsed_text", normalize(F.col("wanted"))).collect()
    )
    assert (
        actual == expected
        and len(actual) == len(notes) + 1
        and {"aaaaaa none aaaaaa", "", None} < set(actual)
    )


def test_empty_terminology_matches_nothing(frame):
    terminology = Terminology(frame([("",), (None,)], "term string"))
    assert terminology.search(frame([("any note",)], "text string")).collect() == []
    cleaned_df = Cleaner(Keywords(("any",)), terminology=terminology).clean(
        frame([("Any note. Two.",)], "text string")
    )
    assert cleaned_df.first().parsed_text == "any note"
