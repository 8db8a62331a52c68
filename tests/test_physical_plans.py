"""Test the physical plan properties that jobs need in order to scale to very large tables."""

import re

import pytest
from pyspark.sql import functions as F

from notetriage.operators import selection, vocabulary
from notetriage.queries import features, scoring
from notetriage.session import repartition_to_cores
from notetriage.settings import RUN_DATE


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_date_filter_pushdown_and_column_pruning(scans, plan_of):
    plan = plan_of(
        selection.filter_created_yesterday(
            selection.select_note_columns(scans["clinical_notes"]), RUN_DATE
        )
    )
    assert (
        "GreaterThanOrEqual(doc_date,2024-01-30T00:00), LessThan(doc_date,2024-01-31T00:00)"
        in plan
    )
    assert "department" not in plan


def test_classification_avoids_shuffle_and_duplicate_evaluation(
    scans, classifier, plan_of
):
    scored_df = classifier.classify(
        selection.filter_by_keywords(scans["clinical_notes"])
    )
    plan = plan_of(scored_df.filter(F.col("predicted_label") == 1))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan
    assert plan.count(") ArrowEvalPython") == 2
    assert plan.count("regexp_extract_all(") == 2


def test_registry_join_does_not_force_broadcast(scans, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    unregistered_df = selection.filter_unregistered(
        scans["clinical_notes"], scans["known_documents"]
    )
    assert "Broadcast" not in plan_of(unregistered_df)


def test_skips_repartition_when_input_has_enough_partitions(spark, plan_of):
    assert "Exchange" not in plan_of(
        repartition_to_cores(spark.range(0, 100, numPartitions=64))
    )


@pytest.mark.parametrize(
    "query", [features.vocabulary_idf, features.train_test_split, scoring.review_queue]
)
def test_global_positions_avoid_single_partition(spark, awkward_dir, plan_of, query):
    assert "SinglePartition" not in plan_of(query(spark, awkward_dir))


@pytest.fixture
def executed_steps(capsys):
    """Return a function that executes a DataFrame and lists the operators in its final plan, root first."""

    def get_executed_operators(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return [
            line.lstrip(" :+-")
            for line in capsys.readouterr()
            .out.partition("Initial Plan")[0]
            .splitlines()
        ]

    return get_executed_operators


@pytest.fixture
def small_skew_limits(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")


def test_explanations_are_ranked_without_window_or_shuffle(scans, classifier, plan_of):
    plan = plan_of(
        classifier.scorer.explain(
            classifier.cleaner.clean(scans["clinical_notes"]), "doc_id"
        )
    )
    assert not re.search("Window|Exchange", plan)


def test_registry_is_shuffled_once_and_hot_key_uses_skew_join(
    spark, scans, executed_steps, small_skew_limits
):
    notes_df = spark.range(0, 20_000, numPartitions=4).withColumn(
        "doc_id", F.greatest(F.col("id"), F.lit(19_900))
    )
    registry_df = scans["known_documents"].union(
        spark.range(1).select(F.lit(19999), F.lit(None))
    )
    operators = executed_steps(selection.filter_unregistered(notes_df, registry_df))
    assert (
        sum("FileScan" in op for op in operators)
        == sum("hashpartitioning(doc_id" in op for op in operators)
        == 1
    )
    assert any("skew=true" in op for op in operators)


def test_hot_term_uses_skew_join(spark, executed_steps, small_skew_limits):
    term = F.greatest(F.col("id"), F.lit(19_900)).cast("string")
    counts_df = spark.range(0, 20_000, numPartitions=4).withColumns(
        {"term": term, "term_count": F.lit(1)}
    )
    vocab = vocabulary.Vocabulary(
        counts_df.select("term", F.lit(1.0).alias("idf")).distinct(), 20_000
    )
    assert any(
        "skew=true" in op
        for op in executed_steps(
            vocabulary.compute_tfidf_weights(counts_df, vocab, "id")
        )
    )


@pytest.mark.parametrize(
    ("n_keys", "pushed"),
    [(2, "In(doc_id, [70,71])"), (300, "GreaterThanOrEqual(doc_id,70)")],
)
def test_load_key_filter_is_pushed_down_to_registry_scan(
    spark, scans, plan_of, n_keys, pushed
):
    registry_df = scans["known_documents"]
    load_df = spark.range(70, 70 + n_keys).toDF("doc_id")
    prefiltered_df = selection.prefilter_by_load_keys(registry_df, load_df, "doc_id")
    assert pushed in plan_of(prefiltered_df)
    assert prefiltered_df.count() == registry_df.join(load_df, "doc_id").count()
