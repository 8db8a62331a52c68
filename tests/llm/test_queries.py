"""Test the report queries and the corpus pipeline on the sample tables."""

import hashlib
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from notetriage.llm import (
    decontamination,
    exact_copies,
    licenses,
    repeated_spans,
    simhash,
    toxicity,
    warc,
)
from notetriage.llm.corpus import ensure_parallelism
from tests.comparison import assert_tables_equal
from tests.llm import brute_force
from tests.llm.brute_force import bag

SQL_BY_QUERY = {
    warc.archived_pages: warc.ARCHIVED_PAGES_SQL,
    exact_copies.exact_copies: exact_copies.EXACT_DUPLICATES_SQL,
    decontamination.benchmark_overlap: decontamination.BENCHMARK_OVERLAP_SQL,
}


@pytest.fixture(
    scope="module",
    params=["small_dir", pytest.param("medium_dir", marks=pytest.mark.thorough)],
)
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_table_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("pages", "documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_tables_equal(query(spark, data_dir), expected)


def test_repeated_spans_match_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force.repeated_spans(
            read_table_rows(data_dir, "documents"), 50
        )
    ]
    assert bag(repeated_spans.repeated_spans(spark, data_dir)) == bag(expected)


def test_near_duplicates_match_brute_force(spark, data_dir):
    expected = brute_force.near_copies(read_table_rows(data_dir, "documents"))
    assert bag(simhash.near_copies(spark, data_dir)) == bag(
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ]
    )


@pytest.mark.parametrize(
    "query", [licenses.stated_licenses, decontamination.benchmark_overlap]
)
def test_scans_use_broadcast_joins_and_run_in_jvm(
    spark, small_dir, query, monkeypatch, capsys
):
    original_write = type(spark.range(1)).write
    monkeypatch.setattr(
        type(spark.range(1)),
        "write",
        property(lambda df: df.explain() or original_write.fget(df)),
    )
    query(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans
    assert not re.search("Python|Pandas|Arrow|RDD|NestedLoop|Cartesian", plans)


def test_repartitions_only_tables_with_few_splits(spark, docs, small_dir):
    assert ensure_parallelism(docs) is docs
    repartitioned_df = ensure_parallelism(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert (
        repartitioned_df.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.thorough
def test_toxicity_accuracy_on_held_out_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored_df = toxicity.toxicity_scores(spark, medium_dir).join(labels_df, "doc_id")
    accuracy = F.avg((F.col("predicted") == F.col("toxic")).cast("int"))
    assert scored_df.where(F.col("held_out")).agg(accuracy).first()[0] > 0.95


def test_each_stage_processes_previous_stage_output(spark, data_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        return lambda session, docs, input_dir: stage_inputs.append(
            docs.collect()
        ) or stage(session, docs, input_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mixed = corpus_pipeline.run(spark, data_dir).collect()
    raw, non_toxic, exact_deduped, near_deduped, decontaminated = stage_inputs
    assert bag(raw) == bag(read_table_rows(data_dir, "documents"))
    assert (
        len(raw)
        > len(non_toxic)
        > len(exact_deduped)
        >= len(near_deduped)
        > len(decontaminated)
    )

    non_toxic_ids = {row.doc_id for row in non_toxic}
    labels = read_table_rows(data_dir, "labels")
    assert sum(
        (doc_id in non_toxic_ids) != toxic for doc_id, _, toxic in labels
    ) > 0.9 * len(labels)
    assert bag(exact_deduped) == bag(
        list({row.text: row for row in sorted(non_toxic)}.values())
    )
    assert {row.doc_id for row in near_deduped} == {
        component_id for *_, component_id in brute_force.near_copies(exact_deduped)
    }
    overlaps = brute_force.compute_contamination(
        near_deduped, read_table_rows(data_dir, "benchmark")
    )
    assert bag(decontaminated) == bag(
        [row for row, overlap in zip(near_deduped, overlaps) if not overlap[2]]
    )

    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    n_mixed_words, n_decontaminated_words = (
        sum(len(row.text.split()) for row in rows) for rows in (mixed, decontaminated)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_decontaminated_words, rel=0.05)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, small_dir, docs, no_docs, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs, small_dir)
    empty_result_df = stage(spark, no_docs, small_dir)
    assert result_df.dtypes == empty_result_df.dtypes == docs.dtypes
    assert empty_result_df.isEmpty()

    input_counts = Counter(docs.collect())
    output_counts = Counter(result_df.collect())
    assert output_counts and output_counts <= (
        input_counts + input_counts if name == "source_mixing" else input_counts
    )
    if name.endswith("dedup"):
        assert len({row.text or "" for row in output_counts}) == output_counts.total()
