"""Test compound abbreviation expansion against a brute-force substring search. All notes are synthetic."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from notetriage.kernels.phrases import PhraseDictionary
from notetriage.operators.phrases import PhraseExpander
from notetriage.queries.text import expand_compound_abbreviations
from notetriage.settings import COMPOUND_ABBREVIATIONS
from tests.comparison import run_sql
from tests.test_kernels import deterministic_settings

DICTIONARY_SCHEMA = "abbreviation string, expansion string"

entries = (
    st.text("aé/. ", min_size=1, max_size=4)
    .map(lambda entry: " ".join(entry.split()))
    .filter(bool)
)
texts = st.lists(
    st.none() | st.text("aaAÉ//.. \n\xa0𝒜1", max_size=14), min_size=1, max_size=4
)


def expand_brute_force(text, dictionary):
    """Return ``(text, n_expanded, n_compound)`` by trying every dictionary entry at every position."""
    if text is None:
        return None, 0, 0
    patterns = {
        entry: re.compile(r"\s+".join(map(re.escape, entry.split(" "))))
        for entry in dictionary
    }
    lowercased = "".join(
        char.lower() if len(char.lower()) == 1 else char for char in text
    )
    parts, matched_entries, pos = [], [], 0
    while pos < len(text):
        candidates = () if text[pos - 1 : pos].isalpha() else patterns.items()
        ends = [
            (match.end(), entry)
            for entry, pattern in candidates
            if (match := pattern.match(lowercased, pos))
        ]
        end, entry = max(
            ((end, entry) for end, entry in ends if not text[end : end + 1].isalpha()),
            default=(0, None),
        )
        parts.append(dictionary.get(entry, text[pos]))
        matched_entries += [entry] if entry else []
        pos = end or pos + 1
    return (
        "".join(parts),
        len(matched_entries),
        sum(not entry.isalpha() for entry in matched_entries),
    )


@deterministic_settings
@given(st.dictionaries(entries, st.sampled_from(["a", "X/a", ""]), max_size=12), texts)
def test_phrase_replacement_matches_brute_force(dictionary, batch):
    actual = PhraseDictionary(dictionary).replace(
        pa.array(["skipped", *batch], pa.string())[1:]
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        expand_brute_force(text, dictionary) for text in batch
    ]


@pytest.mark.parametrize("max_broadcast", [100, 6])
def test_expands_known_examples(frame, max_broadcast):
    abbreviations = [
        ("rt", "radiation therapy"),
        ("s/p", "loses"),
        (" HDR\t", "z"),
        ("hdr", "high dose"),
    ]
    abbreviations += [("", "x"), ("b", None)]
    cases = {
        "S/P chemo/RT, 61y/o": ("status post chemoradiation, 61year-old", 3, 3),
        "HDR \r\n brachy; HDR brachytherapy": (
            "high-dose-rate brachytherapy; high dose brachytherapy",
            2,
            1,
        ),
        "RT-PCR, RT-PCRs": ("reverse transcription PCR, radiation therapy-PCRs", 2, 1),
        "radiotherapy (RT) e.g.f/u": ("radiotherapy e.g.follow-up", 2, 2),
        "gas/pump b": ("gas/pump b", 0, 0),
        "": ("", 0, 0),
        None: (None, 0, 0),
    }
    expander = PhraseExpander(
        frame(abbreviations, DICTIONARY_SCHEMA).coalesce(1),
        COMPOUND_ABBREVIATIONS,
        max_broadcast,
    )
    notes_df = frame(
        [(text, text) for text in cases] * 2, "given string, text string"
    ).coalesce(1)
    assert Counter(expander.expand(notes_df).collect()) == {
        (text, *result): 2 for text, result in cases.items()
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_expansion_query_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    dictionary = (
        dict(zip(*run_sql("FROM abbreviations", data_dir).to_pydict().values()))
        | COMPOUND_ABBREVIATIONS
    )
    notes = zip(
        *run_sql("SELECT doc_id, revision_date, text FROM clinical_notes", data_dir)
        .to_pydict()
        .values()
    )
    actual = zip(
        *expand_compound_abbreviations(spark, data_dir).toArrow().to_pydict().values()
    )
    assert Counter(actual) == Counter(
        (*version, *expand_brute_force(text, dictionary)) for *version, text in notes
    )
