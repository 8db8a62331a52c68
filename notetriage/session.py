"""Spark session defaults and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# These settings only affect performance and verbosity, not results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JVM lowercasing gives the same result and avoids loading the ICU tables on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # N-grams use far more memory than their source text, so cap the Arrow batch size for long notes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan to at least one partition per core before expensive text processing.

    A DataFrame that already has enough partitions is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        with_local_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_local_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
