"""The registry of the department's known documents. It grows without bound, so daily runs must not shuffle it.

Instead, a batch's ids are broadcast to the registry scan, up to a row limit. Larger batches use a regular
join, which still avoids shuffling the registry if it is bucketed by ``doc_id``.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError, MissingInputError
from notetriage.operators.dictionaries import MAX_BROADCAST_KEYS
from notetriage.sources.files import Folder

# Marker file that stores a bucketed directory's bucket count. It is written after the data files.
_BUCKETS = "_BUCKETS"


class IdRange(NamedTuple):
    """A batch's row count, its min and max ``doc_id``, and whether any id is null."""

    n_rows: int
    low: int | None
    high: int | None
    has_null: bool

    @classmethod
    def of(cls, notes: DataFrame) -> IdRange:
        doc_id = F.col("doc_id")
        return cls(
            *notes.agg(
                F.count("*"),
                F.min(doc_id),
                F.max(doc_id),
                F.count(doc_id) < F.count("*"),
            ).first()
        )


class Registry:
    """A table of ``doc_id`` values. ``location`` is a Parquet path if it contains a slash, else a catalog name."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        folder = Folder(spark, location) if "/" in location else None
        if not (folder.exists() if folder else spark.catalog.tableExists(location)):
            raise MissingInputError(f"There is no table at {location}")
        if folder:
            self.is_bucketed = not folder.is_file() and folder.exists(_BUCKETS)
            self._table = _register_bucketed_table(folder) if self.is_bucketed else None
        else:
            self.is_bucketed = [
                col.name for col in spark.catalog.listColumns(location) if col.isBucket
            ] == ["doc_id"]
            self._table = location

    @classmethod
    def in_buckets(
        cls, registry_df: DataFrame, path: str, n_buckets: int | None = None
    ) -> Registry:
        """Copy a registry into a new directory bucketed by ``doc_id``, so that it is shuffled only once.

        ``n_buckets`` defaults to the number of shuffle partitions. The directory remains readable as plain
        Parquet and needs no persistent catalog. New rows must only be written through ``append``.
        """
        spark = registry_df.sparkSession
        folder = Folder(spark, path)
        n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if folder.names():
            raise ConfigurationError(f"{path} is not empty")
        writer = (
            registry_df.repartition(n_buckets, "doc_id")
            .write.bucketBy(n_buckets, "doc_id")
            .sortBy("doc_id")
        )
        writer.saveAsTable(
            _build_table_name(folder, n_buckets), "parquet", "append", path=folder.uri()
        )
        folder.write_text(_BUCKETS, str(n_buckets))
        return cls(spark, path)

    def read(self) -> DataFrame:
        return (
            self.spark.read.table(self._table)
            if self._table
            else self.spark.read.parquet(self.location)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows whose columns match the registry's, in order. Writes at most one file per bucket."""
        if self._table:
            (
                df.repartition(self._n_buckets(), "doc_id") if self.is_bucketed else df
            ).write.insertInto(self._table)
        elif Folder(self.spark, self.location).is_file():
            raise ConfigurationError(
                f"{self.location} is a single file; a registry that grows must be a folder"
            )
        else:
            df.write.parquet(self.location, "append")

    def id_count(self) -> DataFrame:
        """Return a single row with the exact distinct id count, counting null as a value.

        A bucketed registry is deduplicated without a shuffle. Otherwise bigint ids are shuffled as bitmaps,
        with 64 consecutive ids per row.
        """
        ids = self.read().select("doc_id")
        if self.is_bucketed or dict(ids.dtypes)["doc_id"] != "bigint":
            return ids.distinct().groupBy().count()
        bitmaps = ids.groupBy(F.shiftright("doc_id", 6)).agg(
            F.expr("bit_or(shiftleft(1L, int(doc_id & 63))) AS bits")
        )
        return bitmaps.agg(
            F.zeroifnull(F.sum(F.nvl(F.bit_count("bits"), F.lit(1)))).alias("count")
        )

    def unknown(
        self,
        notes: DataFrame,
        id_range: IdRange,
        max_broadcast: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Return the notes whose ``doc_id`` is not in the registry, using a null-safe anti join.

        ``id_range`` must describe ``notes``. Its bounds let the scan skip the files of older documents.
        """
        join_key = F.col("doc_id")
        batch_ids = notes.select(join_key)
        registry_ids = self.read().select(join_key)
        ids_in_range = registry_ids.filter(
            join_key.between(id_range.low, id_range.high)
        )
        can_broadcast = id_range.n_rows <= max_broadcast
        if can_broadcast:
            known_ids = ids_in_range.join(
                F.broadcast(batch_ids), "doc_id", "left_semi"
            ).distinct()
        else:
            known_ids = batch_ids.distinct().join(ids_in_range.distinct(), "doc_id")
        if id_range.has_null:
            known_ids = known_ids.union(
                registry_ids.filter(join_key.isNull()).distinct()
            )
        # The number of matched ids is bounded by the batch's row count, regardless of the registry's size.
        known_ids = (
            F.broadcast(known_ids.toDF("_known_id"))
            if can_broadcast
            else known_ids.toDF("_known_id")
        )
        return notes.join(
            known_ids, join_key.eqNullSafe(F.col("_known_id")), "left_anti"
        )

    def _n_buckets(self) -> int:
        metadata_rows = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self._table}
        ).collect()
        return next(
            int(row.data_type) for row in metadata_rows if row.col_name == "Num Buckets"
        )


def _register_bucketed_table(folder: Folder) -> str:
    """Register a bucketed directory in the catalog, where Spark looks up bucketing, and return the table name."""
    spark = folder.spark
    n_buckets = int(folder.read_text(_BUCKETS))
    table_name = _build_table_name(folder, n_buckets)
    if spark.catalog.tableExists(table_name):
        spark.catalog.refreshTable(table_name)
    else:
        schema_ddl = spark.read.parquet(folder.path).schema.toDDL()
        bucket_spec = (
            f"CLUSTERED BY (doc_id) SORTED BY (doc_id) INTO {n_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION :path",
            {"path": folder.uri()},
        )
    return table_name


def _build_table_name(folder: Folder, n_buckets: int) -> str:
    return (
        f"registry_{hashlib.sha256(folder.uri().encode()).hexdigest()[:16]}_{n_buckets}"
    )
