"""Test source-mixing targets against iterative water-filling, and check that sampling follows them."""

from collections import Counter

import pytest

from notetriage.errors import ConfigurationError
from notetriage.llm.mixing import (
    SourceMixer,
    weights_by_source,
    round_robin_weights,
    source_mix,
)
from tests.llm import brute_force
from tests.llm.brute_force import bag

MIX = SourceMixer(round_robin_weights([3, 1, 2]), budget=1.1, max_epochs=2)


def count_words_by_source(rows):
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").encode().split())
    return dict(sizes)


@pytest.fixture(scope="module")
def plan(docs):
    return MIX.plan(docs).collect()


def test_plan_targets_and_sampled_sizes_on_edge_cases(plan, rows):
    sizes = count_words_by_source(rows)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = brute_force.allocate_by_water_filling(
        sizes, {s: [3, 1, 2][n % 3] for n, s in enumerate(sorted_sources)}, 1.1, 2
    )
    assert (
        0 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )
    assert bag([row[:2] for row in plan]) == bag([(row[0], row[2]) for row in rows])
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            abs(row.repetitions - target / sizes[source]) < 1 for row in source_rows
        )
        assert all(
            row.taken == row.repetitions * row.size <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_sample_matches_plan_regardless_of_partitioning(docs, rows, plan, configure):
    configure("spark.sql.shuffle.partitions", "3")
    sampled_rows = MIX.sample(docs.repartition(3)).collect()
    assert set(bag(sampled_rows)) <= set(bag(rows))
    expected = [row[:2] for row in plan for _ in range(row.repetitions)]
    assert bag([(row.doc_id, row.source) for row in sampled_rows]) == bag(expected)


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(0.5, {"a": 20, "b": 200, None: 835}), (9.0, {"a": 20, "b": 200, None: 2000})],
)
def test_redistributes_excess_until_no_source_exceeds_cap(frame, budget, expected):
    sizes = [("a", 10), ("b", 100), (None, 1000), ("unwanted", 1000), ("empty", 0)]
    mixer = SourceMixer(
        weights_by_source({"a": 10, "b": 1, None: 1, "empty": 5}), budget
    )
    targets_df = mixer.targets(frame(sizes, "source string, source_size long")).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == pytest.approx(
        expected | {"unwanted": 0, "empty": 0}
    )


def test_handles_empty_input_and_rejects_fractional_max_epochs(no_docs):
    sampled_df = MIX.sample(no_docs)
    assert (sampled_df.columns, sampled_df.collect()) == (no_docs.columns, [])
    with pytest.raises(ConfigurationError):
        SourceMixer(round_robin_weights([1]), max_epochs=1.5)


def test_report_matches_water_filling_reference(spark, corpus_dir, rows):
    _, texts, sources, *_ = zip(*rows)
    input_dir = corpus_dir(
        documents={"doc_id": list(range(len(rows))), "text": texts, "source": sources}
    )
    sizes = count_words_by_source(rows)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = brute_force.allocate_by_water_filling(
        sizes, {s: [3, 1, 2][n % 3] for n, s in enumerate(sorted_sources)}, 1.5, 2
    )
    report = sorted(source_mix(spark, input_dir).collect())
    assert [row[:4] for row in report] == [
        (
            n,
            len((text or "").encode().split()),
            sizes[source],
            pytest.approx(targets[source]),
        )
        for n, (text, source) in enumerate(zip(texts, sources))
    ]
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
