"""Pipeline stages that turn source notes into a file for human review: extract, filter, clean and classify.

Each stage can run independently. ``DailyRun`` runs all stages for one date, and ``backfill`` covers a date range.
A table location is a Parquet path if it contains a slash, and a catalog table name otherwise.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from notetriage.errors import (
    ConfigurationError,
    EmptyBatchError,
    MalformedRecordsError,
    MissingInputError,
)
from notetriage.functions import dates
from notetriage.operators import selection
from notetriage.operators.cleaning import Cleaner
from notetriage.operators.scoring import Classifier, Scorer
from notetriage.operators.terminology import Terminology
from notetriage.plans.reporting import (
    log,
    build_profile_aggregate,
    report_count,
    report_rows,
)
from notetriage.session import run_concurrently
from notetriage.settings import EXTRACT_KEYWORDS, Keywords
from notetriage.sources.archive import PartitionedArchive, prune_partitions
from notetriage.sources.batches import BatchSource, BatchStore
from notetriage.sources.files import Folder
from notetriage.sources.registry import IdRange, Registry
from notetriage.sources.schemas import BATCH_SCHEMAS, STAGED_NOTE_SCHEMA
from notetriage.sources.scratch import scratch_scope


@dataclass(frozen=True)
class FilterReport:
    n_recent: int
    n_known_ids: int
    n_new: int


@dataclass(frozen=True)
class BatchReport:
    batch_date: date
    n_rows: int
    n_malformed: int


def extract(
    spark: SparkSession,
    source: str,
    staging: str,
    run_date: date,
    column_names: Mapping[str, str] | None = None,
    keywords: Keywords | Terminology = EXTRACT_KEYWORDS,
    partitioned_by: Sequence[str] = (),
    feed: str | None = None,
) -> int:
    """Overwrite the staging table with keyword-matching notes created the day before ``run_date``.

    ``column_names`` maps any of the five staging columns to its name in the source. If the source is
    partitioned by creation date (see ``prune_partitions``), only that day's partition is read.

    ``feed`` is the landing table for incoming notes. If set, the source must be a ``PartitionedArchive``.
    Rows loaded the day before ``run_date`` are first added to the archive, and late-arriving rows that
    missed their own run are also staged.
    """
    for location in filter(None, [source, feed]):
        _check_safe_to_overwrite(spark, staging, location)
        _check_inputs_exist(spark, location)
    late_dfs = []
    if feed:
        daily_load = selection.filter_loaded_yesterday(_table(spark, feed), run_date)
        PartitionedArchive(spark, source).add(daily_load)
        late_dfs = [
            selection.filter_created_before_yesterday(
                selection.select_note_columns(daily_load, column_names), run_date
            )
        ]
    created_col = (column_names or {}).get("doc_date", "doc_date")
    notes = selection.select_note_columns(
        _read_run_source(spark, source, run_date, created_col, partitioned_by),
        column_names,
    )
    candidates = reduce(
        DataFrame.union, late_dfs, selection.filter_created_yesterday(notes, run_date)
    )
    matched_notes = selection.filter_by_keywords(candidates, keywords)

    observation = Observation()
    writer = matched_notes.observe(
        observation, F.count("*").alias("n_rows")
    ).write.mode("overwrite")
    if "/" in staging:
        writer.parquet(staging)
    else:
        writer.saveAsTable(staging)
    return report_count(f"Notes staged for {run_date}", observation.get["n_rows"])


def _table(spark: SparkSession, location: str) -> DataFrame:
    return (
        spark.read.parquet(location) if "/" in location else spark.read.table(location)
    )


def _read_run_source(
    spark: SparkSession,
    source: str,
    run_date: date,
    created_col: str,
    partitioned_by: Sequence[str],
) -> DataFrame:
    if (
        PartitionedArchive.is_at(spark, source)
        and (archive := PartitionedArchive(spark, source)).created == created_col
    ):
        return archive.created_on(run_date - timedelta(1))
    return prune_partitions(_table(spark, source), run_date, run_date, partitioned_by)


def _check_safe_to_overwrite(spark: SparkSession, staging: str, source: str) -> None:
    """Raise if the staging location equals, contains or is inside the source, or is a single file."""
    if "/" in staging and "/" in source:
        staging_dir = Folder(spark, staging)
        source_dir = Folder(spark, source)
        overlapping = staging_dir.contains(source_dir) or source_dir.contains(
            staging_dir
        )
    else:
        overlapping = staging.lower() == source.lower()
    if overlapping:
        raise ConfigurationError(
            f"Replacing {staging} would change the source {source}"
        )
    if "/" in staging and Folder(spark, staging).is_file():
        raise ConfigurationError(
            f"{staging} is a single file; the staging table must be a folder"
        )


def _check_inputs_exist(spark: SparkSession, *locations: str) -> None:
    for location in locations:
        if not (
            Folder(spark, location).exists()
            if "/" in location
            else spark.catalog.tableExists(location)
        ):
            raise MissingInputError(f"There is no table at {location}")


def filter_new(
    staging: str,
    registry_location: str,
    store: BatchStore,
    run_date: date,
    with_late: bool = False,
) -> FilterReport:
    """Write the recently revised, unregistered staged notes as the ``new`` batch for ``run_date``.

    With ``with_late``, recency is measured from each note's original run date, so notes are not
    dropped just because they arrived late.
    """
    spark = store.spark
    _check_inputs_exist(spark, staging)
    staged = (
        spark.read.schema(STAGED_NOTE_SCHEMA).parquet(staging)
        if "/" in staging
        else spark.read.table(staging)
    )
    as_of = dates.get_run_date(F.col("doc_date")) if with_late else run_date
    recent_notes = selection.filter_recently_revised(staged, as_of)
    registry = Registry(spark, registry_location)

    def write_new_batch() -> tuple[int, int]:
        id_range = IdRange.of(recent_notes)
        return id_range.n_rows, store.write(
            "new", run_date, registry.unknown(recent_notes, id_range)
        )

    (n_recent, n_new), (n_known_ids,) = run_concurrently(
        spark, [write_new_batch, lambda: registry.id_count().first()]
    )
    return FilterReport(
        report_count("Staged notes revised within a week", n_recent),
        report_count("Distinct known document ids", n_known_ids),
        report_count(f"New notes for {run_date}", n_new),
    )


def clean_batch(
    source: BatchSource,
    store: BatchStore,
    cleaner: Cleaner,
    batch_date: date | None = None,
    strict: bool = False,
) -> BatchReport:
    """Clean the ``new`` batch for ``batch_date`` (default: latest) and write it as the ``processed`` batch."""
    with scratch_scope():
        batch_date, records = _open_batch(source, "new", batch_date, strict)
        notes = records.filter(F.col("well_formed")).drop("well_formed")
        n_written, n_malformed = run_concurrently(
            store.spark,
            [
                lambda: store.write(
                    "processed", batch_date, cleaner.clean_and_flag(notes, "text")
                ),
                lambda: report_malformed(records, f"the new batch of {batch_date}"),
            ],
        )
        report_count(f"Notes cleaned for {batch_date}", n_written)
        return BatchReport(batch_date, n_written, n_malformed)


def classify_batch(
    source: BatchSource,
    store: BatchStore,
    scorer: Scorer,
    batch_date: date | None = None,
    strict: bool = False,
) -> BatchReport:
    """Classify the ``processed`` batch for ``batch_date`` (default: latest) and write it for review."""
    with scratch_scope():
        batch_date, records = _open_batch(source, "processed", batch_date, strict)
        if records.filter(F.col("well_formed")).isEmpty():
            store.withdraw_later_stages("processed", batch_date)
            raise EmptyBatchError(
                f"The processed batch of {batch_date} holds no well-formed record"
            )
        notes = records.filter(F.col("well_formed")).drop("well_formed")
        profile = Observation()
        observed_notes = notes.observe(
            profile, build_profile_aggregate(notes.schema).alias("columns")
        )
        n_written, n_malformed = run_concurrently(
            store.spark,
            [
                lambda: store.write(
                    "classified", batch_date, scorer.score(observed_notes, "text")
                ),
                lambda: report_malformed(
                    records, f"the processed batch of {batch_date}"
                ),
            ],
        )
        report_rows("Columns of the processed batch", profile.get["columns"])
        report_count(f"Notes classified for {batch_date}", n_written)
        return BatchReport(batch_date, n_written, n_malformed)


def report_malformed(records: DataFrame, batch_name: str) -> int:
    """Count the malformed records, and warn if there are any.

    This runs as a separate Spark job. An ``Observation`` on the write would lose the count when no
    record is well formed, because Spark prunes an empty shuffle and its upstream operators from the plan.
    """
    n_malformed = records.filter(~F.col("well_formed")).count()
    if n_malformed:
        log.warning("Malformed records left out of %s: %d", batch_name, n_malformed)
    return n_malformed


def _open_batch(
    source: BatchSource, stage: str, batch_date: date | None, strict: bool
) -> tuple[date, DataFrame]:
    batch_date = batch_date or source.newest(stage)
    if batch_date is None:
        raise MissingInputError(f"There is no {stage} batch to read")
    records = source.records(stage, batch_date)
    if strict and (n_malformed := records.filter(~F.col("well_formed")).count()):
        raise MalformedRecordsError(
            f"Malformed records in the {stage} batch of {batch_date}: {n_malformed}"
        )
    return batch_date, records


@dataclass(frozen=True)
class DailyRun:
    """Pipeline run for a single date, configured with its tables, model and output store.

    ``source``, ``registry``, ``staging`` and ``feed`` (see ``extract``) are table locations. Each stage is
    tried up to ``attempts`` times, ``pause`` seconds apart. If all attempts fail, the last error is raised.
    """

    run_date: date
    source: str
    registry: str
    staging: str
    store: BatchStore
    classifier: Classifier
    column_names: Mapping[str, str] | None = None
    attempts: int = 3
    pause: float = 0.0
    keywords: Keywords | Terminology = EXTRACT_KEYWORDS
    partitioned_by: Sequence[str] = ()
    feed: str | None = None

    def run(self, resume: bool = False) -> dict[str, int]:
        """Run the stages in order and return the row count of each executed stage.

        With ``resume``, stages completed by an earlier run are skipped.
        """
        store, run_date = self.store, self.run_date
        cleaner = self.classifier.cleaner
        scorer = self.classifier.scorer
        extract_args = self.column_names, self.keywords, self.partitioned_by, self.feed
        steps = {
            "staged": lambda: extract(
                store.spark, self.source, self.staging, run_date, *extract_args
            ),
            "new": lambda: filter_new(
                self.staging, self.registry, store, run_date, with_late=bool(self.feed)
            ).n_new,
            "processed": lambda: clean_batch(store, store, cleaner, run_date).n_rows,
            "classified": lambda: classify_batch(store, store, scorer, run_date).n_rows,
        }
        finished = self.finished_stages() if resume else []
        if finished:
            log.info("Already complete for %s: %s", run_date, ", ".join(finished))
        return {
            name: self._with_retries(name, step)
            for name, step in steps.items()
            if name not in finished
        }

    def finished_stages(self) -> list[str]:
        """Return the stages before the first incomplete or stale one. A batch is stale if older than its input."""
        finished, upstream_completed_at = [], 0
        for stage in BATCH_SCHEMAS:
            completed_at = self.store.completed_at(stage, self.run_date)
            if completed_at is None or completed_at < upstream_completed_at:
                break
            finished.append(stage)
            upstream_completed_at = completed_at
        return ["staged", *finished] if finished else []

    def reconcile(self) -> DataFrame:
        """Return summary counts of each stage's stored output. Stages without a complete batch report zeros."""
        spark, staging = self.store.spark, self.staging
        _check_inputs_exist(spark, staging)
        staged = (
            spark.read.schema(STAGED_NOTE_SCHEMA).parquet(staging)
            if "/" in staging
            else spark.read.table(staging)
        )
        stage_dfs = {"staged": staged}
        for stage, schema in BATCH_SCHEMAS.items():
            if self.store.completed_at(stage, self.run_date) is None:
                stage_dfs[stage] = spark.createDataFrame([], schema)
            else:
                stage_dfs[stage] = self.store.read(stage, self.run_date)
        return reduce(
            DataFrame.unionByName,
            (_compute_stage_stats(*item) for item in stage_dfs.items()),
        )

    def _with_retries(self, stage: str, step: Callable[[], int]) -> int:
        for attempt in range(1, self.attempts):
            try:
                return step()
            except Exception as error:
                log.warning(
                    "Stage %r failed (attempt %d of %d): %s",
                    stage,
                    attempt,
                    self.attempts,
                    error,
                )
                time.sleep(self.pause)
        return step()


def _compute_stage_stats(stage: str, df: DataFrame) -> DataFrame:
    has_predictions = "predicted_label" in df.columns
    n_positive = (
        F.count_if(F.col("predicted_label") == 1)
        if has_predictions
        else F.lit(None).cast("long")
    )
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count("*").alias("n_rows"),
        F.count_distinct("doc_id").alias("n_documents"),
        F.zeroifnull(F.sum(F.length("text"))).alias("n_chars"),
        n_positive.alias("n_positive"),
    )


def backfill(
    notes: DataFrame,
    registry: Registry,
    classifier: Classifier,
    store: BatchStore,
    start_date: date = date.min,
    end_date: date = date.max,
    keywords: Keywords | Terminology = EXTRACT_KEYWORDS,
) -> list[date]:
    """Rebuild the classified batches for run dates ``start_date`` to ``end_date`` inclusive in one job.

    Unlike the original daily run, a backfill includes late-arriving notes. Existing batches in the
    range that no longer have any notes are emptied. As in a daily run, note ids are looked up in
    the registry. Returns the dates that have notes.
    """
    with scratch_scope():
        dated_notes = selection.with_batch_date(
            selection.filter_created_for_runs(notes, start_date, end_date)
        )
        recent_notes = selection.filter_recently_revised(
            dated_notes, F.col("batch_date")
        )
        matched_notes = selection.filter_by_keywords(
            registry.unknown(recent_notes, IdRange.of(recent_notes)), keywords
        )
        batch_dates = store.write_days(
            "classified",
            classifier.classify(matched_notes),
            lambda day: start_date <= day <= end_date,
        )
        report_count("Batches rebuilt", len(batch_dates))
        return batch_dates
