"""Test skewed input where duplicates of one row, id included, make up a third of the table. All texts are synthetic."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from notetriage.llm import corpus, warc
from notetriage.llm.exact_copies import drop_exact_duplicates
from notetriage.llm.mixing import SourceMixer, round_robin_weights
from notetriage.llm.repeated_spans import remove_repeated_spans
from notetriage.llm.simhash import find_near_duplicates
from tests.llm import brute_force
from tests.llm.brute_force import bag
from tests.llm.made_up import generate_text

DISTINCT_ROWS = [(n, generate_text(random.Random(n), 30), "web") for n in range(60)]
DUPLICATED_ROW = (
    99,
    f"{DISTINCT_ROWS[0][1]} {generate_text(random.Random(99), 30)}",
    "spam",
)
ROWS = DISTINCT_ROWS + [DUPLICATED_ROW] * 30


@pytest.fixture
def flooded(frame, monkeypatch):
    monkeypatch.setattr(corpus, "_COPIES_AT_ONCE", 7)
    return frame(ROWS, "doc_id long, text string, source string").coalesce(2)


def test_explode_copies_numbers_copies_across_multiple_partitions(frame, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    copies_df = corpus.explode_copies(
        frame([(1, 1_000_001), (2, 1)], "key long, copies long"), spread_by="key"
    )
    with_partition_id_df = copies_df.withColumn("task", F.spark_partition_id())
    totals_df = with_partition_id_df.groupBy("key").agg(
        F.count("*"), F.sum("copy"), F.size(F.collect_set("task")) > 1
    )
    assert bag(totals_df) == bag(
        [(1, 1_000_001, sum(range(1_000_002)), True), (2, 1, 1, False)]
    )


def test_duplicates_are_partially_aggregated_before_shuffle(flooded, capsys):
    deduped_df = drop_exact_duplicates(flooded)
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan
    assert plan.rindex("Exchange hashpartitioning") < plan.index("partial_min_by")
    assert bag(deduped_df) == bag([*DISTINCT_ROWS, DUPLICATED_ROW])


def test_small_table_without_duplicates_does_not_shuffle_text(flooded, capsys):
    drop_exact_duplicates(flooded.filter(F.col("source") == "web")).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_find_near_duplicates_reports_every_duplicate_row(flooded):
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in brute_force.near_copies(ROWS)
    ]
    assert bag(find_near_duplicates(flooded).select("doc_id", "component_id")) == bag(
        expected
    )


def test_span_removal_aggregates_duplicates_that_would_overflow_a_block(
    flooded, capsys
):
    result_df = remove_repeated_spans(flooded, block_bytes=4000)
    result_df.explain()
    assert "partial_count" in capsys.readouterr().out
    assert bag(result_df) == bag(brute_force.repeated_spans(ROWS, 50))


def test_fractional_epoch_samples_duplicates_proportionally(flooded):
    mixer = SourceMixer(round_robin_weights([1]), budget=1.4)
    spam_plan_df = mixer.plan(flooded).filter(F.col("source") == "spam")
    assert Counter(row.repetitions for row in spam_plan_df.collect()) == {1: 18, 2: 12}
    assert Counter(row.source for row in mixer.sample(flooded).collect()) == {
        "spam": 42,
        "web": 84,
    }


def test_mixer_preserves_rows_that_differ_only_in_an_extra_column(frame):
    rows = [
        (1, "same words", "web", datetime(2024, 1, 1, microsecond=n)) for n in (1, 2, 2)
    ]
    docs = frame(rows, "doc_id long, text string, source string, seen_at timestamp_ntz")
    assert bag(SourceMixer(round_robin_weights([1]), budget=2).sample(docs)) == bag(
        rows * 2
    )


def test_duplicate_pages_are_written_by_multiple_tasks(
    spark, frame, tmp_path, monkeypatch, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(warc, "_MOST_REPEATS_PER_TASK", 7)
    monkeypatch.setattr(corpus, "_COPIES_AT_ONCE", 7)
    pages_df = frame(
        [(7, None, "x" * 1000)] * 40, "page_id long, url string, html string"
    )
    assert warc.write_archives(pages_df, str(tmp_path)).count() > 1

    records = warc.read_archives(spark, str(tmp_path)).collect()
    (response,) = (record for record in records if record.record_type == "response")
    assert len({record.record_id for record in records}) == 40
    assert Counter(record.refers_to for record in records) == {
        None: 1,
        response.record_id: 39,
    }
