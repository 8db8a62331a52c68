"""Logging and profiling helpers for jobs. Only counts and summaries are logged, never note contents."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from notetriage.functions.weights import percentage

log = logging.getLogger("notetriage")


def report_count(label: str, n_rows: int) -> int:
    """Log and return a row count. Zero is logged as a warning, since it usually means a feed has stopped."""
    log.log(logging.INFO if n_rows else logging.WARNING, "%s: %d", label, n_rows)
    return n_rows


def report_table(title: str, summary: DataFrame) -> list[Row]:
    """Collect, log and return a summary, which must stay small regardless of data volume."""
    return report_rows(title, summary.collect())


def report_rows(title: str, rows: list[Row]) -> list[Row]:
    """Log rows as an aligned table, and return them."""
    header = list(rows[0].asDict()) if rows else []
    cells = [header, *([_format_cell(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = (
        "  ".join(cell.ljust(width) for cell, width in zip(line, widths))
        for line in cells
    )
    log.info("%s\n%s", title, "\n".join(f"  {line.rstrip()}" for line in lines))
    return rows


def _format_cell(value: object) -> str:
    if value is None:
        return "-"
    return f"{value:.4f}" if isinstance(value, float) else str(value)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and null/NaN statistics, computed in a single pass."""
    return df.agg(build_profile_aggregate(df.schema).alias("columns")).select(
        F.inline("columns")
    )


def build_profile_aggregate(schema: StructType) -> Column:
    """Build the ``profile_columns`` rows as one aggregate expression that can be observed during a write."""

    def profile_field(field: StructField) -> Column:
        column = F.col("`{}`".format(field.name.replace("`", "``")))
        is_missing = column.isNull()
        if isinstance(field.dataType, (FloatType, DoubleType)):
            is_missing = is_missing | F.isnan(column)
        n_rows = F.count("*")
        n_null = F.count_if(is_missing)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            n_rows.alias("n_rows"),
            n_null.alias("n_null"),
            percentage(n_null, n_rows).alias("null_pct"),
        )

    return F.array(*map(profile_field, schema))
