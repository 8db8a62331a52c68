"""Test content-defined chunking, and check exact deduplication against an in-memory group-by on text."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from notetriage.llm import exact_copies
from notetriage.llm.exact_copies import (
    chunk_rows,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm import made_up
from tests.llm.brute_force import bag
from tests.test_kernels import deterministic_settings


def split_into_chunks(texts, mean_bytes):
    batch = pa.record_batch(
        {"n": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )
    chunks_by_text = [[] for _ in texts]
    for row in pa.Table.from_batches(chunk_rows([batch], mean_bytes)).to_pylist():
        assert row["position"] == len(chunks_by_text[row["n"]])
        chunks_by_text[row["n"]].append(row["chunk"])
    return chunks_by_text


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@deterministic_settings
@given(
    st.lists(st.binary(max_size=300) | st.just(b"ab" * 200), min_size=1, max_size=5),
    st.sampled_from([1, 16, 200]),
)
def test_chunking_is_lossless_and_independent_of_batching(texts, mean_bytes):
    chunks_by_text = split_into_chunks(texts, mean_bytes)
    assert [b"".join(chunks) for chunks in chunks_by_text] == texts
    assert chunks_by_text == [
        split_into_chunks([text], mean_bytes)[0] for text in texts
    ]
    assert all(
        len(chunk) <= 8 * mean_bytes for chunks in chunks_by_text for chunk in chunks
    )


def test_insertion_changes_only_nearby_chunks():
    text = made_up.generate_text(random.Random(1), 5000).encode()
    before, after = split_into_chunks([text, b"A new beginning. " + text], 256)
    assert len(before) > 50
    assert len(set(after) - set(before)) <= 2


@pytest.mark.parametrize(("digest_bits", "broadcast_bytes"), [(64, 10**9), (6, 0)])
def test_matches_reference_despite_hash_collisions(
    docs, rows, monkeypatch, digest_bits, broadcast_bytes
):
    monkeypatch.setattr(exact_copies, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    result_df = find_exact_duplicates(docs, digest_bits=digest_bits).drop(
        "recipe", "key"
    )
    assert bag(result_df) == bag(list(expected_duplicate_groups(rows)))


def test_keeps_one_row_per_text_and_shuffles_full_rows_once(
    docs, rows, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = drop_exact_duplicates(docs)
    result_df.explain("formatted")
    # Full rows are shuffled either as the ``row`` column or in the ``min_by`` aggregation buffer.
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*(?:row|valueWithExtremumOrdering)#",
                capsys.readouterr().out,
            )
        )
        == 1
    )
    deduped = bag(result_df)
    assert deduped <= bag(rows)
    assert bag([row[:1] for row in deduped.elements()]) == bag(
        [row[:1] for row in expected_duplicate_groups(rows) if row[3]]
    )
    assert len({row[1] or "" for row in deduped}) == deduped.total()


def test_handles_empty_input(no_docs):
    deduped_df = drop_exact_duplicates(no_docs)
    assert (deduped_df.columns, deduped_df.collect()) == (no_docs.columns, [])
