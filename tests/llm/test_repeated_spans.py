"""Test the suffix sorter against ``sorted``, and span removal against a brute-force index of all windows."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from notetriage.errors import ConfigurationError
from notetriage.llm import repeated_spans
from notetriage.llm.repeated_spans import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    PIECES_SCHEMA,
    RepeatSearch,
    SuffixSorter,
    remove_repeated_spans,
)
from notetriage.llm.routes import RelayRouter
from tests.llm import brute_force
from tests.llm.brute_force import bag
from tests.test_kernels import deterministic_settings

FRAGMENTS = ["a", "b", "\0", "é", "ab" * 20, "a" * 70, "\0" * 40, "abcdefghij"]
repetitive_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


def run_search_steps(search, rows):
    """Run the five search steps on Arrow tables. Return the result and the pieces sent to each shard."""

    def partition_by(table, key):
        return [
            table.filter(pc.equal(table[key], partition_id))
            for partition_id in range(search.shards)
        ]

    def map_partitions(step, *inputs):
        return pa.concat_tables(
            [step(*group) for group in zip(*inputs) if group[0].num_rows]
            or [inputs[0][0]]
        )

    schema = pa.schema(
        {"doc_id": "int64", "text": "binary", "copies": "int64", "block": "int32"}
    )
    columns = [*zip(*rows), [1] * len(rows), np.arange(len(rows)) % search.shards]
    blocks = partition_by(pa.table(columns, schema=schema), "block")
    shared_anchors = map_partitions(
        search.find_shared,
        partition_by(map_partitions(search.list_anchors, blocks), "shard"),
    )
    pieces = partition_by(
        map_partitions(
            search.cut_pieces, blocks, partition_by(shared_anchors, "block")
        ),
        "shard",
    )
    repeats = pa.concat_tables(map(search.find_repeats, pieces))
    result = map_partitions(
        search.cut_repeats, blocks, partition_by(repeats, "block")
    ).to_pylist()
    spans = ([tuple(span.values()) for span in row["spans"]] for row in result)
    return [
        (row["doc_id"], row["n_bytes"], removed_spans, row["kept"])
        for row, removed_spans in zip(result, spans)
    ], pieces


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@deterministic_settings
@given(repetitive_texts, st.sampled_from([3, 50, 1000]))
def test_concatenated_buckets_equal_suffix_array(text, bucket_size):
    data = text.encode()
    buckets = SuffixSorter(np.frombuffer(data, np.uint8)).buckets(
        np.arange(len(data)), bucket_size
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.none() | st.integers(-2, 4), repetitive_texts),
        min_size=1,
        max_size=7,
    ),
    st.sampled_from([8, 21, 50, 130]),
    st.integers(1, 3),
    st.sampled_from([0, 150, 10**6]),
)
def test_removed_spans_are_independent_of_partitioning(
    rows, min_length, n_shards, skew_threshold
):
    actual, _ = run_search_steps(
        RepeatSearch(min_length, n_shards, skew_threshold, 16), rows
    )
    assert bag(actual) == bag(brute_force.repeated_spans(rows, min_length))


def test_phrase_in_every_document_is_balanced_across_shards():
    rng = random.Random(1)
    phrase = " all rights are reserved by the page's owner "
    rows = [
        (doc_id, rng.randbytes(8).hex() + phrase + rng.randbytes(8).hex())
        for doc_id in range(3000)
    ]

    def get_max_shard_fraction(skew_threshold):
        _, pieces = run_search_steps(RepeatSearch(50, 8, skew_threshold, 1000), rows)
        shard_sizes = [
            pc.sum(pc.binary_length(shard["content"])).as_py() or 0 for shard in pieces
        ]
        return max(shard_sizes) / sum(shard_sizes)

    assert (
        get_max_shard_fraction(skew_threshold=500)
        < 0.15
        < 0.25
        < get_max_shard_fraction(skew_threshold=10**9)
    )


def test_span_removal_handles_edge_case_rows(docs, rows):
    result_df = remove_repeated_spans(
        docs, block_bytes=60_000, bucket_size=20_000, crowded_load=10_000
    )
    assert bag(result_df) == bag(brute_force.repeated_spans(rows, 50))


def test_relay_routing_does_not_change_results(docs, rows, no_docs):
    result_df = remove_repeated_spans(
        docs, block_bytes=20_000, crowded_load=10_000, max_direct_shards=1
    )
    assert bag(result_df) == bag(brute_force.repeated_spans(rows, 50))
    assert remove_repeated_spans(no_docs, max_direct_shards=1).collect() == []


def test_relay_routing_limits_rows_sent_per_block_with_many_shards():
    n_shards, rng = 250_000, random.Random(3)
    texts = [rng.randbytes(500) for _ in range(400)] * 2
    block = pa.table(
        {"doc_id": range(800), "text": texts, "copies": [1] * 800, "block": [7] * 800}
    )
    search = RepeatSearch(50, n_shards, 10**6, 1000, deflates=False)
    pieces = search.cut_pieces(block, search.find_shared(search.list_anchors(block)))
    assert (
        RelayRouter(PIECES_SCHEMA, "shard", n_shards).send(pieces, 7).num_rows
        <= 500
        < 10_000
        < pieces.num_rows
    )


@pytest.mark.parametrize("max_direct_shards", [1, 100])
def test_text_is_shuffled_once(docs, capsys, max_direct_shards):
    result_df = remove_repeated_spans(docs, max_direct_shards=max_direct_shards)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)


def test_handles_empty_input_and_rejects_too_small_min_length(no_docs):
    assert remove_repeated_spans(no_docs).collect() == []
    with pytest.raises(ConfigurationError):
        remove_repeated_spans(no_docs, min_length=7)


def test_empty_texts_count_toward_block_size(spark, monkeypatch):
    shard_counts = []
    monkeypatch.setattr(
        repeated_spans,
        "RepeatSearch",
        lambda min_length, n_shards, *limits: shard_counts.append(n_shards),
    )
    remove_repeated_spans(
        spark.range(10_000).selectExpr("id AS doc_id", "'' AS text"), block_bytes=3_200
    )
    assert shard_counts == [100]
