"""Incremental Parquet tables that use numbered commits to make writes idempotent.

Each commit is a separate directory and becomes visible once Spark writes its success marker. Completed
commits are never rewritten or deleted, so a job can read a table while writing its next version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notetriage.errors import ConfigurationError
from notetriage.operators.selection import prefilter_by_load_keys
from notetriage.sources.files import SUCCESS_MARKER, Folder


class AppendTable:
    """An append-only table that writes each numbered load exactly once.

    Every ``compact_every`` loads, all rows are also written to a compacted copy sorted by the first
    column. Readers then open only that copy and the subsequent loads, without listing earlier ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_cols: Sequence[str] = (),
        compact_every: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.divided_by = list(partition_cols)
        self.compact_every = compact_every

    def append(self, load_id: int, df: DataFrame) -> None:
        """Write a load unless it is already complete, overwriting partial output from a failed attempt."""
        if self.has(load_id):
            return
        df = df.to(self.schema)
        if self.divided_by:
            df = df.hint("rebalance", *self.divided_by)
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.folder / f"load={load_id}", "overwrite", self.divided_by)
        if self.compact_every and (load_id + 1) % self.compact_every == 0:
            sorted_df = self.read().orderBy(self.schema[0].name)
            sorted_df.write.parquet(self.folder / f"_compacted/{load_id}", "overwrite")

    def has(self, load_id: int) -> bool:
        return self.folder.exists(f"load={load_id}/{SUCCESS_MARKER}")

    def read(self, load_filter: Callable[[int], bool] | None = None) -> DataFrame:
        """Read the complete loads, optionally only those whose ID satisfies ``load_filter``."""
        compactions = (
            [] if load_filter else self.folder.holding(SUCCESS_MARKER, "_compacted/*")
        )
        if compactions:
            last_compacted_id = max(map(int, compactions))
            compacted_df = self.spark.read.schema(self.schema).parquet(
                self.folder / f"_compacted/{last_compacted_id}"
            )
            return compacted_df.union(
                self._read_loads(takewhile(self.has, count(last_compacted_id + 1)))
            )
        load_ids = (
            int(name.partition("=")[2])
            for name in self.folder.holding(SUCCESS_MARKER, "load=*")
        )
        return self._read_loads(
            load_id for load_id in load_ids if not load_filter or load_filter(load_id)
        )

    def _read_loads(self, load_ids: Iterable[int]) -> DataFrame:
        paths = [self.folder / f"load={load_id}" for load_id in load_ids]
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.fieldNames())


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts. Key matching is null-safe.

    An upsert writes only the affected rows. Every ``snapshot_every``-th commit writes a full
    snapshot instead, which bounds the number of deltas that a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def read(self) -> DataFrame:
        return self._read(self._live_commits())

    def upsert(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        commit: int | None = None,
    ) -> None:
        """Insert rows with new keys and update rows with existing keys.

        ``merge_fn`` reduces the union of the incoming rows and matching existing rows to one row per
        key. Without it, incoming keys must be unique and their rows replace existing ones. Streaming
        callers pass the batch ID as ``commit`` so that a replayed batch is skipped.
        """
        live_commits = self._live_commits()
        next_commit = _number(live_commits[-1]) + 1 if live_commits else 0
        if commit is not None and commit == next_commit - 1:
            return
        if commit is not None and commit != next_commit:
            raise ConfigurationError(
                f"{self.folder.path} expects commit {next_commit}, not {commit}: "
                "the table belongs to another stream checkpoint"
            )
        existing_df = self._read(live_commits)
        changes_df = df.to(self.schema)
        if merge_fn:
            candidates_df = (
                prefilter_by_load_keys(existing_df, changes_df, self.keys[0])
                if live_commits
                else existing_df
            )
            changes_df = merge_fn(
                changes_df.unionByName(
                    self._matching(candidates_df, changes_df, "left_semi")
                )
            )
        if 0 < len(live_commits) < self.snapshot_every:
            commit_type, output_df = "changes", changes_df
        else:
            commit_type = "snapshot"
            output_df = self._overlay(existing_df, changes_df)
        # Sort files by key to enable data skipping in later upserts.
        sorted_df = output_df.to(self.schema).sortWithinPartitions(*self.keys)
        sorted_df.write.parquet(
            self.folder / f"{next_commit:08d}-{commit_type}", "overwrite"
        )

    def _live_commits(self) -> list[str]:
        """Return the names of the latest snapshot and all subsequent delta commits, in order."""
        names = sorted(self.folder.holding(SUCCESS_MARKER, "[0-9]*-*"), key=_number)
        snapshot_indices = [
            index for index, name in enumerate(names) if name.endswith("snapshot")
        ]
        return names[snapshot_indices[-1] :] if snapshot_indices else []

    def _read(self, commits: list[str]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema)
        snapshot_df, *delta_dfs = (
            reader.parquet(self.folder / name) for name in commits
        )
        return (
            self._overlay(snapshot_df, self._latest(delta_dfs))
            if delta_dfs
            else snapshot_df
        )

    def _latest(self, delta_dfs: list[DataFrame]) -> DataFrame:
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        versioned_dfs = (
            df.withColumn("_commit", F.lit(index)) for index, df in enumerate(delta_dfs)
        )
        latest_row = F.max_by(F.struct(*self.schema.fieldNames()), "_commit").alias(
            "row"
        )
        return (
            reduce(DataFrame.union, versioned_dfs)
            .groupBy(*self.keys)
            .agg(latest_row)
            .select("row.*")
        )

    def _overlay(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self._matching(existing_df, changes_df, "left_anti").unionByName(
            changes_df
        )

    def _matching(
        self, existing_df: DataFrame, changes_df: DataFrame, how: str
    ) -> DataFrame:
        changed_keys_df = changes_df.select(
            *(F.col(key).alias(f"_{key}") for key in self.keys)
        ).distinct()
        join_conditions: list[Column] = [
            F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys
        ]
        return existing_df.join(changed_keys_df, join_conditions, how)


def _number(commit_name: str) -> int:
    return int(commit_name.partition("-")[0])
