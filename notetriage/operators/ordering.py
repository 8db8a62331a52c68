"""Exact row positions and running totals that are safe for skewed groups.

A window partitioned by group sorts each group in a single task, which fails when one label,
patient or document holds a large share of the rows. Instead, the rows are range-partitioned
evenly by sort order, each partition is processed independently, and a table with about one row
per partition supplies the offsets from preceding partitions. The partitions are materialized so
that their sampled boundaries stay stable across downstream reads and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notetriage.operators.dictionaries import broadcast_if_small
from notetriage.sources.scratch import ScratchTable

_MAX_BROADCAST_OFFSETS = 500_000


def with_position(
    df: DataFrame, order: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    ``order`` must have no ties. The input is scanned twice, so materialize it first if it is expensive.
    """
    partitioned_df = ScratchTable(
        _partition_by_range(df, by, order)
        .sortWithinPartitions(*by, *order)
        .withColumn("_row", F.monotonically_increasing_id())
    ).rows
    group_window = Window.partitionBy("_group")
    cumulative_rows = F.sum("_rows").over(group_window.orderBy("_slice"))
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_row").alias("_first_row"))
        .select(
            "_group",
            "_slice",
            (cumulative_rows - F.col("_rows") - F.col("_first_row")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return partitioned_df.join(
        broadcast_if_small(offsets_df, _MAX_BROADCAST_OFFSETS), ["_group", "_slice"]
    ).select(
        *df.columns, (F.col("_row") + F.col("_offset")).alias("position"), "group_size"
    )


def with_preceding_aggregates(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
    totals: Mapping[str, Column],
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of each row's group, in ascending ``order``.

    Each entry in ``totals`` adds a column with the sum over those rows, or 0 if there are none.
    Each entry in ``latest`` adds a column with the last non-null value among them. ``order`` must
    have no ties.
    """
    latest = latest or {}
    input_cols = {**totals, **latest}
    partitioned_df = ScratchTable(
        _partition_by_range(df, by, order).withColumns(input_cols)
    ).rows

    def aggregate_preceding(window: Window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        sums = {name: F.sum(name).over(preceding_window) for name in totals}
        return sums | {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in latest
        }

    partition_aggs_df = partitioned_df.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(name) for name in totals),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias(
                name
            )
            for name in latest
        ),
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carryover = F.struct(
        *(
            value.alias(name)
            for name, value in aggregate_preceding(group_window).items()
        )
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition remains.
    carryover_df = (
        partition_aggs_df.withColumns(
            {"_carry": carryover, "_part": F.row_number().over(group_window)}
        )
        .filter(F.col("_part") > 1)
        .select("_group", "_slice", "_carry")
    )

    local_aggs_df = partitioned_df.withColumns(
        aggregate_preceding(Window.partitionBy("_group", "_slice").orderBy(*order))
    )
    return local_aggs_df.join(
        F.broadcast(carryover_df), ["_group", "_slice"], "left"
    ).select(
        *df.columns,
        *(
            (F.zeroifnull(name) + F.zeroifnull(f"_carry.{name}")).alias(name)
            for name in totals
        ),
        *(F.coalesce(name, f"_carry.{name}").alias(name) for name in latest),
    )


def _partition_by_range(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    # Wrap the group columns in a struct to make the join key null-safe.
    group_key = F.struct(*by) if by else F.lit(0)
    return df.repartitionByRange(*by, *order).withColumns(
        {"_group": group_key, "_slice": F.spark_partition_id()}
    )
