"""Test benchmark decontamination against a brute-force n-gram search."""

import pytest

from notetriage.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force, made_up
from tests.llm.brute_force import bag

ITEM_SCHEMA = "item_id long, text string"


@pytest.fixture(scope="module")
def items(frame):
    return frame(made_up.make_benchmark_rows(), ITEM_SCHEMA)


@pytest.fixture(scope="module")
def expected(rows):
    return brute_force.compute_contamination(rows, made_up.make_benchmark_rows())


@pytest.mark.parametrize("max_broadcast_bytes", [10**9, 4000])
def test_matches_reference_with_single_or_multiple_broadcasts(
    docs, items, expected, max_broadcast_bytes
):
    result_df = find_contamination(docs, items, max_broadcast_bytes=max_broadcast_bytes)
    assert bag(result_df.drop("key")) == bag(expected)
    assert {(9, 0), (10, 10)} <= {row[1:3] for row in expected}
    assert ["10", "2", "9"] in [row[-1] for row in expected]


def test_drop_keeps_clean_rows_unchanged(docs, rows, items, expected):
    assert bag(drop_contaminated(docs, items)) == bag(
        [row for row, stats in zip(rows, expected) if not stats[2]]
    )


def test_cut_removes_only_contaminated_words(docs, rows, items, expected):
    cleaned_rows = cut_contaminated_spans(docs, items).collect()
    assert bag([row for row, stats in zip(rows, expected) if not stats[2]]) <= bag(
        cleaned_rows
    )
    assert "... zebras " in [row.text for row in cleaned_rows]
    cleaned_stats = brute_force.compute_contamination(
        cleaned_rows, made_up.make_benchmark_rows()
    )
    assert bag([row[:3] for row in cleaned_stats]) == bag(
        [(doc_id, n - n_matched, 0) for doc_id, n, n_matched, *_ in expected]
    )


def test_handles_empty_benchmark_and_empty_corpus(docs, rows, no_docs, items, frame):
    assert bag(find_contamination(docs, frame([], ITEM_SCHEMA)).drop("key")) == bag(
        brute_force.compute_contamination(rows, [])
    )
    assert drop_contaminated(no_docs, items).collect() == []


def test_cut_removes_matches_created_by_previous_cut(frame):
    # The benchmark items are synthetic.
    items_df = frame(
        [(1, "one two three four"), (2, "red green blue black")],
        "item_id long, text string",
    )
    texts = [
        (1, "Keep one two red green blue black three four this."),
        (2, "one two three"),
    ]
    cleaned_df = cut_contaminated_spans(
        frame(texts, "doc_id long, text string"), items_df, window_words=4
    )
    assert sorted(cleaned_df.collect()) == [(1, "Keep this."), (2, "one two three")]
