"""Test Bloom filter matching of keyword sets too large for one automaton against a naive search. All data is synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from notetriage.kernels import sieve
from notetriage.operators.terminology import Terminology
from notetriage.sources.scratch import scratch_scope
from tests.test_kernels import deterministic_settings

strings = st.text("aaab\0é🙂", max_size=14)
KEYWORDS = [(f"dose {n} gy",) for n in range(12)] + [("é",), ("x. dose",)]
TEXTS = [
    ("Dose 1 Gy, dose 11 Gy. None. DOSE 1 GY",),
    ("Box. Dose É",),
    ("dose 1",),
    ("",),
    (None,),
] * 2


def build_bloom_filter(keywords, n_bits):
    filter_bits = pa.Table.from_batches(
        sieve.marks(
            [pa.record_batch({"keyword": ["sliced off", *keywords]})[1:]], n_bits
        )
    )
    segments = (
        sieve.stretch_of(filter_bits.filter(pc.field("stretch") == n))
        for n in filter_bits["stretch"].to_pylist()
    )
    return sieve.assemble_filter(
        (segment.to_pylist()[0].values() for segment in segments), n_bits
    )


@deterministic_settings
@given(
    st.sets(strings.filter(len), min_size=1),
    st.lists(st.none() | st.lists(st.none() | strings), min_size=1),
)
def test_finds_each_occurrence_exactly_once(keywords, rows):
    rows = [*rows, ["".join(sorted(keywords))]]
    list_array = pa.array([["sliced off"], *rows], pa.list_(pa.string()))
    input_batch = pa.record_batch(
        {"number": range(-1, len(rows)), "pieces": list_array}
    )[1:]
    batches = sieve.find_candidates(
        [input_batch], build_bloom_filter(keywords, 2 * sieve.FILTER_SEGMENT_BITS)
    )
    actual = [
        (row["number"], row["candidate"], sorted(row["places"]))
        for batch in batches
        for row in batch.to_pylist()
    ]
    expected = [
        (row_id, keyword.encode(), indices)
        for row_id, fragments in enumerate(rows)
        for keyword in keywords
        if (
            indices := [
                i
                for i, s in enumerate(fragments or [])
                for pos in range(len(s or ""))
                if s.startswith(keyword, pos)
            ]
        )
    ]
    assert sorted(actual) == sorted(expected)


def test_note_scan_count_does_not_grow_with_keyword_count(frame):
    keywords_df = frame(KEYWORDS, "term string")
    notes_df = frame(TEXTS, "text string")
    expected = Counter(Terminology(keywords_df).search(notes_df).collect())
    table_counts = set()
    for max_characters in (100, 20):
        with scratch_scope() as scope:
            assert (
                Counter(
                    Terminology(keywords_df, max_characters).search(notes_df).collect()
                )
                == expected
            )
            table_counts.add(len(scope.tables))
    assert len(table_counts) == 1 and expected.total() == 4


def test_results_are_unchanged_when_keywords_exceed_max_filter_size(frame, monkeypatch):
    monkeypatch.setattr("notetriage.operators.terminology._MAX_SIEVE_BITS", 150)
    keywords_df = frame(KEYWORDS, "term string")
    notes_df = frame(TEXTS, "text string")
    actual, expected = (
        Terminology(keywords_df, limit).search(notes_df).collect()
        for limit in (20, 1000)
    )
    assert Counter(actual) == Counter(expected)
