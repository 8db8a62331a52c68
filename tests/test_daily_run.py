"""Tests for the daily run's reporting, failure handling, retries and resumption."""

import csv
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError, EmptyBatchError, MissingInputError
from notetriage.plans import maintenance, stages
from notetriage.plans.stages import DailyRun, backfill
from notetriage.queries import daily, scoring
from notetriage.settings import RUN_DATE
from notetriage.sources.batches import BatchStore
from notetriage.sources.registry import Registry
from tests.comparison import assert_tables_equal, run_sql


class FlakyStore(BatchStore):
    """Batch store that fails the first ``n_failures`` writes of the processed batch and records every attempt."""

    def __init__(self, spark, path, n_failures=0):
        super().__init__(spark, path)
        self.n_failures, self.attempts = n_failures, []

    def write(self, stage, day, df):
        self.attempts.append(stage)
        if stage == "processed" and self.attempts.count(stage) <= self.n_failures:
            raise OSError("the share is away")
        return super().write(stage, day, df)


@pytest.fixture
def day(spark, tables, classifier, tmp_path):
    return DailyRun(
        RUN_DATE,
        source=tables.path("clinical_notes"),
        registry=tables.path("known_documents"),
        staging=str(tmp_path / "staging"),
        store=FlakyStore(spark, str(tmp_path)),
        classifier=classifier,
    )


def test_extract_maps_columns_and_overwrites_catalog_table(spark, frame, caplog):
    created_at = datetime(2024, 1, 30, 9)
    source_df = frame(
        [(1, 2, created_at, None, "had rt"), (3, 4, created_at, None, "heart")],
        "patient int, doc_id long, doc_date timestamp_ntz, revision_date timestamp_ntz, body string",
    )
    source_df.write.saveAsTable("live_notes")
    column_mapping = {"pt_id": "patient", "text": "body"}
    for _ in range(2):
        assert (
            stages.extract(
                spark, "live_notes", "staged_notes", RUN_DATE, column_mapping
            )
            == 1
        )
    assert spark.read.table("staged_notes").collect() == [
        (1, 2, created_at, None, "had rt")
    ]

    assert (
        stages.extract(
            spark, "live_notes", "staged_notes", date(2024, 2, 1), column_mapping
        )
        == 0
    )
    assert "Notes staged for 2024-02-01: 0" in caplog.text
    assert (
        spark.read.table("staged_notes").count(),
        spark.read.table("live_notes").count(),
    ) == (0, 2)


def test_extract_rejects_missing_source_and_overlapping_staging_path(
    spark, day, tables
):
    for missing_source in (tables.path("absent"), "absent"):
        with pytest.raises(MissingInputError):
            stages.extract(spark, missing_source, day.staging, RUN_DATE)
    for staging in (day.source, tables.folder, f"file:{day.source}/inner"):
        with pytest.raises(ConfigurationError):
            stages.extract(spark, day.source, staging, RUN_DATE)


def test_filter_requires_staging_and_registry_tables(day):
    for staging, registry in ((day.staging, day.registry), (day.source, day.staging)):
        with pytest.raises(MissingInputError):
            stages.filter_new(staging, registry, day.store, RUN_DATE)


def test_stage_succeeds_after_two_retries(day, awkward_dir):
    day.store.n_failures = 2
    expected = run_sql(daily.STAGE_STATS_SQL, awkward_dir)
    assert day.run() == {row["stage"]: row["n_rows"] for row in expected.to_pylist()}
    assert day.store.attempts == [
        "new",
        "processed",
        "processed",
        "processed",
        "classified",
    ]
    assert_tables_equal(day.reconcile(), expected)


def test_run_aborts_on_third_failure_and_completes_on_resume(day):
    day.store.n_failures = 3
    with pytest.raises(OSError):
        day.run()
    assert day.store.attempts == ["new", "processed", "processed", "processed"]
    assert list(day.run(resume=True)) == ["processed", "classified"]
    assert day.run(resume=True) == {}

    stages.filter_new(day.staging, day.registry, day.store, RUN_DATE)
    assert day.finished_stages() == ["staged", "new"]


def test_run_without_notes_fails_only_at_last_stage(day):
    empty_run = replace(day, run_date=date(2020, 1, 1), attempts=1)
    with pytest.raises(EmptyBatchError):
        empty_run.run()
    assert empty_run.finished_stages() == ["staged", "new", "processed"]


def test_empty_rerun_invalidates_previous_review_batch(day):
    n_classified = day.run()["classified"]
    with pytest.raises(EmptyBatchError):
        replace(day, registry=day.source, attempts=1).run()
    assert [row.n_rows for row in day.reconcile().collect()][1:] == [0, 0, 0]
    assert day.store.newest("classified") is None
    assert (
        day.run()["classified"]
        == day.store.read_all("classified").count()
        == n_classified
    )


def test_filter_counts_known_ids_regardless_of_staged_rows(spark, day, scans):
    n_known = scans["known_documents"].select("doc_id").distinct().count()
    stages.extract(spark, day.source, day.staging, date(2020, 1, 1))
    assert stages.filter_new(
        day.staging, day.registry, day.store, RUN_DATE
    ) == stages.FilterReport(0, n_known, 0)
    assert stages.filter_new(
        day.staging, day.staging, day.store, RUN_DATE
    ) == stages.FilterReport(0, 0, 0)


def test_backfill_rerun_drops_newly_registered_documents(
    spark, day, scans, classifier, tmp_path
):
    registry_path = str(tmp_path / "registry")
    scans["known_documents"].union(
        spark.range(1).select(F.lit(None), F.lit(None))
    ).write.parquet(registry_path)

    def run_backfill():
        backfill(
            scans["clinical_notes"],
            Registry(spark, registry_path),
            classifier,
            day.store,
        )
        return dict(
            day.store.read_all("classified").groupBy("batch_date").count().collect()
        )

    initial_counts = run_backfill()
    assert (
        maintenance.register_documents(
            day.store.read_all("classified"), registry_path, RUN_DATE
        )
        > 0
    )
    assert run_backfill() == {}
    assert day.store.days("classified") == sorted(initial_counts)


def test_review_queue_files_are_sorted_by_position(
    spark, awkward_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    queue = (
        scoring.review_queue(spark, awkward_dir, str(tmp_path))
        .orderBy("position")
        .collect()
    )
    part_files = sorted((tmp_path / "review_queue").glob("*.csv"))
    csv_rows = [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert [int(row["doc_id"]) for row in csv_rows] == [row.doc_id for row in queue]
