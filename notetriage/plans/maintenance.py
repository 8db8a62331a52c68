"""Maintenance jobs for stored tables. Merges and purges are idempotent."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.functions import dates
from notetriage.operators.cleaning import Cleaner
from notetriage.operators.sampling import filter_valid_labels
from notetriage.operators.versions import current_versions, verdicts
from notetriage.operators.vocabulary import (
    Vocabulary,
    fit_vocabulary,
    merge_vocabularies,
)
from notetriage.plans.reporting import log
from notetriage.settings import TextSettings
from notetriage.sources.files import Folder
from notetriage.sources.incremental import AppendTable, KeyedTable
from notetriage.sources.models import load_vocabulary, save_vocabulary
from notetriage.sources.registry import IdRange, Registry
from notetriage.sources.scratch import ScratchTable, scratch_scope

_PURGE_LOG_SCHEMA = (
    "batch_date date, doc_id long, revision_date timestamp_ntz, loaded_at timestamp_ntz"
)
_STORED_NOTE_SCHEMA = f"{_PURGE_LOG_SCHEMA}, pt_id long, text string"


def register_documents(batch: DataFrame, registry_location: str, run_date: date) -> int:
    """Append the batch's unregistered ids to the registry, so later runs do not export them again.

    The registry is a Parquet directory or a catalog table, and any bucketing is preserved. New rows
    populate ``recorded_at`` and ``inserted`` if those columns exist, and leave any others null.
    Returns the number of rows inserted.
    """
    registry = Registry(batch.sparkSession, registry_location)
    ids = batch.select("doc_id").dropna()
    new_ids = registry.unknown(ids, IdRange.of(ids)).distinct()
    values = {
        "doc_id": F.col("doc_id"),
        "recorded_at": dates.start_of_day(dates.day(run_date)),
        "inserted": F.lit(True),
    }
    columns = (
        values.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in registry.read().schema
    )
    with scratch_scope():
        inserts = ScratchTable(new_ids.select(*columns), n_rows=F.count("*"))
        registry.append(inserts.rows)
    n_inserted = inserts.totals["n_rows"]
    log.info("Documents registered for %s: %d", run_date, n_inserted)
    return n_inserted


class VerdictRegistry:
    """Table of each document's earliest ``recorded_at`` and latest verdict, keyed by ``doc_id``."""

    _SCHEMA = (
        "doc_id long, recorded_at timestamp_ntz, was_known boolean, "
        "reviewed_at timestamp_ntz, review_id long, verdict int"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self._SCHEMA, ["doc_id"])

    def merge_known(self, known_documents: DataFrame) -> None:
        known = known_documents.dropna(subset="doc_id").select("doc_id", "recorded_at")
        null_review_columns = dict.fromkeys(
            ["reviewed_at", "review_id", "verdict"], F.lit(None)
        )
        self.table.upsert(
            known.withColumns({"was_known": F.lit(True), **null_review_columns}),
            self._combine,
        )

    def merge_decisions(self, decisions: DataFrame) -> None:
        """Upsert decisions, ignoring any that are older than the stored verdict."""
        default_columns = {"recorded_at": F.lit(None), "was_known": F.lit(False)}
        self.table.upsert(
            verdicts(decisions).withColumns(default_columns), self._combine
        )

    def read(self) -> DataFrame:
        """Return the registry with each document's merge ``action``: inserted, updated or unchanged."""
        action = (
            F.when(~F.col("was_known"), "inserted")
            .when(F.col("verdict").isNotNull(), "updated")
            .otherwise("unchanged")
        )
        columns = (
            "doc_id",
            "recorded_at",
            "verdict",
            "reviewed_at",
            action.alias("action"),
        )
        return self.table.read().select(*columns)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        merged = df.groupBy("doc_id").agg(
            F.min("recorded_at").alias("recorded_at"),
            F.bool_or("was_known").alias("was_known"),
            F.max(F.struct("reviewed_at", "review_id", "verdict")).alias("latest"),
        )
        return merged.select("doc_id", "recorded_at", "was_known", "latest.*")


class CurrentNotesTable:
    """Table of each document's latest version, regardless of how loads are batched or ordered."""

    _SCHEMA = (
        "doc_id long, pt_id long, doc_date timestamp_ntz, revision_date timestamp_ntz, "
        "text string, department string, loaded_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self._SCHEMA, ["doc_id"])

    def merge(self, new_notes: DataFrame) -> None:
        self.table.upsert(new_notes.dropna(subset="doc_id"), current_versions)

    def read(self) -> DataFrame:
        return self.table.read()


def build_vocabulary(notes: DataFrame, settings: TextSettings) -> Vocabulary:
    """Build the full vocabulary from raw notes, applying the same cleaning as training."""
    return fit_vocabulary(
        Cleaner(settings.keywords).clean(notes), settings, notes.count()
    )


def extend_vocabulary(
    path: str,
    new_notes: DataFrame,
    settings: TextSettings,
    load_name: str | None = None,
) -> Vocabulary:
    """Merge a load of notes into a stored vocabulary and recompute all IDF weights.

    Previously merged loads are skipped. Without ``load_name``, a load is identified by its row count and checksum.
    """
    spark = new_notes.sparkSession
    existing = load_vocabulary(spark, path)
    n_notes, checksum = new_notes.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    load_name = load_name or f"{n_notes} rows with checksum {checksum}"
    if load_name in existing.loads:
        log.info("The vocabulary already holds the load %r", load_name)
        return existing
    incoming = fit_vocabulary(
        Cleaner(settings.keywords).clean(new_notes), settings, n_notes
    )
    save_vocabulary(
        merge_vocabularies(existing, replace(incoming, loads=(load_name,))), path
    )
    return load_vocabulary(spark, path)


class PurgeableNoteStore:
    """Parquet note store partitioned by ``batch_date``, with an audit log of purged rows.

    Data is written to a new directory under ``parent_dir``. A purge only ever rewrites that directory.
    """

    def __init__(self, dated_notes: DataFrame, parent_dir: str):
        self.spark = dated_notes.sparkSession
        self.folder = Folder(self.spark, f"{parent_dir}/held-{uuid.uuid4().hex}")
        self.log = AppendTable(self.spark, self.folder / "purge_log", _PURGE_LOG_SCHEMA)
        self._purges = 0
        self._replace_batches(
            dated_notes.select(*self.log.schema.names, "pt_id", "text")
        )

    def remaining(self) -> DataFrame:
        return self.spark.read.schema(_STORED_NOTE_SCHEMA).parquet(
            self.folder / "batches"
        )

    def purge(self, decisions: DataFrame, cutoff: date) -> int:
        """Delete rows that were reviewed at or after their load time and before the ``cutoff`` date.

        Only affected partitions are rewritten. The log is written first and skips rows already logged,
        so a partially failed purge is safe to retry. Returns the number of rows deleted.
        """
        with scratch_scope():
            before_cutoff = filter_valid_labels(decisions).filter(
                F.col("reviewed_at") < dates.start_of_day(dates.day(cutoff))
            )
            reviews = ScratchTable(
                before_cutoff.groupBy("doc_id").agg(
                    F.max("reviewed_at").alias("last_review")
                )
            ).rows
            notes = self.remaining().join(reviews, "doc_id", "left")
            should_purge = F.nvl(
                F.col("last_review") >= F.col("loaded_at"), F.lit(False)
            )
            log_entry = F.struct(*self.log.schema.names).alias("entry")
            log_entries = notes.filter(should_purge).select(log_entry)
            to_purge = ScratchTable(
                log_entries, n=F.count("*"), days=F.collect_set("entry.batch_date")
            )
            if affected_dates := to_purge.totals["days"]:
                new_entries = to_purge.rows.join(
                    self.log.read().select(log_entry).distinct(), "entry", "left_anti"
                )
                self.log.append(self._purges, new_entries.select("entry.*"))
                self._purges += 1

                retained_df = notes.filter(
                    F.col("batch_date").isin(affected_dates) & ~should_purge
                ).drop("last_review")
                retained = ScratchTable(retained_df, days=F.collect_set("batch_date"))
                self._replace_batches(retained.rows)
                for batch_date in set(affected_dates).difference(
                    retained.totals["days"]
                ):
                    empty_df = retained.rows.drop("batch_date").limit(0)
                    empty_df.write.parquet(
                        self.folder / f"batches/batch_date={batch_date}", "overwrite"
                    )
            log.info("Rows purged: %d", to_purge.totals["n"])
            return to_purge.totals["n"]

    def _replace_batches(self, df: DataFrame) -> None:
        writer = df.hint("rebalance", "batch_date").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder / "batches", "overwrite", ["batch_date"])
