"""Test row positions, running totals, train/test splits and pruning when groups span many partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from notetriage.operators import vocabulary
from notetriage.operators.ordering import with_position, with_preceding_aggregates
from notetriage.operators.sampling import with_train_test_split
from notetriage.queries import evaluation, features, monitoring, scoring
from tests.comparison import assert_tables_equal, run_sql
from tests.test_queries_match_sql import SQL_BY_QUERY


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure("spark.sql.shuffle.partitions", "11")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(frame):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(30))]),
            key,
            rng.choice([None] * 20 + [key]),
        )
        for key in rng.sample(range(1_000), 400)
    ]
    return frame(rows, "name string, key int, rare int")


@pytest.mark.parametrize("by", [[], ["name"]])
def test_positions_match_window_function(skewed, by):
    window = Window.partitionBy(*by)
    position = F.row_number().over(window.orderBy(F.desc("key"))).cast("long") - 1
    expected_df = skewed.withColumns(
        {"position": position, "group_size": F.count("*").over(window)}
    )
    assert_tables_equal(
        with_position(skewed, [F.desc("key")], by), expected_df.toArrow()
    )


@pytest.mark.parametrize("by", [[], ["name"]])
def test_running_aggregates_match_window_function(skewed, by):
    window = (
        Window.partitionBy(*by)
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            "total": F.zeroifnull(F.sum("rare").over(window)),
            "last": F.last("rare", True).over(window),
        }
    )
    actual_df = with_preceding_aggregates(
        skewed, ["key"], by, {"total": F.col("rare")}, {"last": F.col("rare")}
    )
    assert_tables_equal(actual_df, expected_df.toArrow())


@pytest.mark.parametrize(
    "query",
    [
        scoring.patient_earlier_evidence,
        monitoring.revision_label_changes,
        evaluation.roc_auc,
    ],
)
def test_ordered_queries_match_sql_across_partitions(spark, awkward_dir, query):
    assert_tables_equal(
        query(spark, awkward_dir), run_sql(SQL_BY_QUERY[query], awkward_dir)
    )


@pytest.mark.parametrize(("n_examples", "n_test"), [(20, 6), (11, 4), (1, 1)])
def test_split_produces_exact_test_set_size(spark, n_examples, n_test):
    split_df = with_train_test_split(spark.range(n_examples).toDF("example_id"))
    assert split_df.filter(F.col("split") == "test").count() == n_test


def test_split_depends_on_seed_not_partitioning(spark, medium_dir):
    split_rows = sorted(features.train_test_split(spark, medium_dir).collect())
    shuffled_df = (
        features.stratified_folds(spark, medium_dir).drop("fold").repartition(7)
    )
    assert sorted(with_train_test_split(shuffled_df).collect()) == split_rows
    assert sorted(with_train_test_split(shuffled_df, seed=5).collect()) != split_rows
    quartile_counts = Counter(
        4 * i // len(split_rows)
        for i, row in enumerate(split_rows)
        if row.split == "test"
    )
    assert all(
        0.2 < 4 * quartile_counts[quartile] / len(split_rows) < 0.4
        for quartile in range(4)
    )


def test_rank_pruning_matches_heap_pruning(frame, monkeypatch):
    terms_df = frame(
        [(f"t{n}", n % 7, n % 3) for n in range(90)],
        "term string, total_count long, df long",
    )
    heap_result = vocabulary.prune(terms_df, 2, 13).toArrow()
    monkeypatch.setattr(vocabulary, "_MAX_HEAP_SIZE", 0)
    assert_tables_equal(vocabulary.prune(terms_df, 2, 13), heap_result)
