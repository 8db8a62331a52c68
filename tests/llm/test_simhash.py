"""Test SimHash fingerprints, close pairs and connected components against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.llm.corpus import skew_safe_left_join, with_group_totals
from notetriage.llm.simhash import (
    find_close_pairs,
    connected_components,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.brute_force import bag


@pytest.fixture(scope="module")
def expected(rows):
    return brute_force.near_copies(rows)


def test_find_near_duplicates_handles_edge_case_rows(docs, expected):
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicates(docs).collect()
    ]
    assert bag(actual) == bag(expected)
    assert (
        max(
            Counter(
                component_id for _, component_id in {row[1:] for row in expected}
            ).values()
        )
        > 3
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(docs, rows, expected):
    deduped_rows = bag(drop_near_duplicates(docs))
    components = brute_force.find_connected_components(
        brute_force.find_pairs_within_distance(
            (fingerprint for _, fingerprint, _ in expected), 2
        )
    )
    component_ids = {
        components.get(fingerprint, fingerprint): component_id
        for _, fingerprint, component_id in expected
    }
    assert deduped_rows <= bag(rows)
    assert Counter(row[0] for row in deduped_rows.elements()) == Counter(
        component_ids.values()
    )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 512), (1, 2), (2, 512), (2, 3), (3, 8)]
)
def test_each_close_pair_is_found_once_regardless_of_bucket_size(
    frame, distance, max_bucket
):
    rng = random.Random(distance)
    centers = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(3, 64, 4), rng.randint(0, 3)))
        for _ in range(200)
    )
    unsigned_fingerprints = (rng.choice(centers) ^ mask for mask in flip_masks)
    fingerprints = {value - 2**64 * (value >= 2**63) for value in unsigned_fingerprints}
    pairs_df = find_close_pairs(
        frame([(value,) for value in fingerprints], "fingerprint long"),
        distance,
        max_bucket,
    )
    assert Counter(map(frozenset, pairs_df.collect())) == Counter(
        brute_force.find_pairs_within_distance(fingerprints, distance)
    )


def test_connected_components_of_path_star_and_random_edges_in_small_slices(frame):
    rng = random.Random(3)
    edges = [*((n, n + 1) for n in range(150)), *((-1, -n) for n in range(1, 150))]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(100)]
    rng.shuffle(edges)
    edges_df = frame(edges, "a long, b long").coalesce(1)
    node_labels = connected_components(
        edges_df, slice_edges=70, max_broadcast_roots=100
    ).collect()
    components = {
        node: frozenset(
            other_node
            for other_node, other_label in node_labels
            if other_label == label
        )
        for node, label in node_labels
    }
    assert len(node_labels) == len(components)
    assert components == brute_force.find_connected_components(edges)


def test_hot_key_is_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(2000).withColumn(
        "group", F.greatest(F.col("id"), F.lit(1899))
    )
    totals_df = with_group_totals(skewed_df, "group", "id", least=(F.min, "id"))
    joined_df = skew_safe_left_join(
        skewed_df,
        skewed_df.groupBy("group").agg(F.min("id").alias("least")),
        "group",
        "id",
    )
    for result_df in (totals_df, joined_df):
        result_rows = result_df.select("id", "least", F.spark_partition_id()).collect()
        assert sorted(row[:2] for row in result_rows) == [
            (n, n if n > 1899 else 0) for n in range(2000)
        ]
        assert max(Counter(row[2] for row in result_rows).values()) < 1000


def test_handles_empty_input_and_rejects_too_large_max_distance(no_docs):
    deduped_df = drop_near_duplicates(no_docs)
    assert (deduped_df.columns, deduped_df.collect()) == (no_docs.columns, [])
    with pytest.raises(ConfigurationError):
        find_close_pairs(no_docs, max_distance=9)
