"""Resample a corpus to match target source weights, with a cap on the number of epochs per source."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.llm.corpus import (
    WHITESPACE_DELIMITED_WORD,
    document_key,
    explode_copies,
    ensure_parallelism,
    row_key,
    get_salt_count,
    select_rows_by_key,
    text_or_empty,
)
from notetriage.operators.ordering import with_position
from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.scratch import ScratchTable

# Adds a ``weight`` column to the sources DataFrame, which may be arbitrarily large.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and the target word count of its source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mix_plan = SOURCE_MIX.plan(ensure_parallelism(docs))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def round_robin_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_position(sources, [F.col("source").asc_nulls_last()])
        weight_index = (F.col("position") % len(weights)).cast("int")
        return indexed.select(
            *sources.columns,
            F.lit([*map(float, weights)])[weight_index].alias("weight"),
        )

    return assign_weights


def weights_by_source(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that looks up weights by source name. The ``None`` key matches a null source."""
    weight = F.when(F.lit(False), default_weight)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(F.lit(source)), float(value))
    return lambda sources: sources.withColumn(
        "weight", weight.otherwise(float(default_weight))
    )


@dataclass(frozen=True)
class SourceMixer:
    """Allocate a word budget across sources by weight and sample documents to fill it.

    The total is ``budget`` times the corpus word count, and each source is capped at ``max_epochs``
    times its own word count. If every source reaches its cap, the remaining budget is unused.

    Documents must have a ``source`` column. Null is treated as a distinct source, and null text counts
    as zero words. Sources with no words or no positive weight are not sampled. Duplicate rows count as
    separate documents, and empty input gives an empty result. The output is deterministic for a given
    ``seed``, regardless of partitioning.
    """

    weighting: WeightingStrategy
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or self.max_epochs < 1
            or self.max_epochs != int(self.max_epochs)
        ):
            raise ConfigurationError(
                "A mix needs a budget of 0 or more and a whole number of epochs"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, repetitions, taken, key`` for each input row.

        Every document is sampled once per full epoch of its source. For the remaining partial epoch,
        documents are added in seeded random order as long as each moves the source closer to its
        target, so the total is within half a document of the target.
        """
        exploded = explode_copies(self._shares(docs, document_key()), spread_by="key")
        in_partial_epoch = F.col("copy") <= F.col("extra")
        mix_plan = exploded.withColumn(
            "repetitions", (F.col("epochs") + in_partial_epoch.cast("int")).cast("int")
        )
        sampled_words = (F.col("repetitions") * F.col("size")).alias("taken")
        return mix_plan.select(
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "repetitions",
            sampled_words,
            "key",
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with all input columns, repeating each row as specified by ``plan``."""
        repetitions = F.col("epochs") * F.col("copies") + F.col("extra")
        return select_rows_by_key(
            docs,
            row_key(),
            self._shares(docs, row_key()).withColumn("repetitions", repetitions),
        )

    def _shares(self, docs: DataFrame, key: Column) -> DataFrame:
        """Compute sample counts for each distinct key and source.

        All ``copies`` are sampled ``epochs`` times, and ``extra`` of them are sampled once more.
        """
        word_count = F.regexp_count(
            text_or_empty(), F.lit(WHITESPACE_DELIMITED_WORD)
        ).cast("long")
        # Wrap the source in a struct to make the join key null-safe.
        source_key = F.struct(F.col("source").cast("string").alias("source"))
        doc_sizes = docs.select(
            key, source_key.alias("origin"), word_count.alias("size")
        )
        deduplicated = ScratchTable(
            doc_sizes.groupBy("key", "origin", "size").agg(F.count("*").alias("copies"))
        ).rows
        total_words = F.col("size") * F.col("copies")

        # Split the random sort key into range buckets so no single task has to sort an entire source.
        sort_key = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "key.doc_id", "key.text_hash"), 32
        )
        bucketed = deduplicated.withColumns(
            {
                "draw": sort_key,
                "range": F.shiftright(sort_key * get_salt_count(docs.sparkSession), 32),
            }
        )
        bucket_sizes = ScratchTable(
            bucketed.groupBy("origin", "range").agg(
                F.sum(total_words).alias("range_size")
            )
        ).rows
        sources = bucket_sizes.groupBy("origin").agg(
            F.sum("range_size").alias("source_size")
        )
        targets = self.targets(sources.withColumn("source", F.col("origin.source")))

        cumulative_size = F.sum("range_size").over(
            Window.partitionBy("origin").orderBy("range")
        )
        bucket_offsets = bucket_sizes.withColumn(
            "before", cumulative_size - F.col("range_size")
        ).join(targets, "origin")
        bucket_window = Window.partitionBy("origin", "range").orderBy("draw", "key")
        preceding_words = (
            F.col("before")
            + F.sum(total_words).over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - total_words
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        with_shortfall = bucketed.join(bucket_offsets, ["origin", "range"]).withColumns(
            {
                "epochs": epochs,
                "missing": F.col("target")
                - epochs * F.col("source_size")
                - preceding_words,
            }
        )
        rounded_copies = F.ceil(F.col("missing") / F.col("size") - 0.5)
        needed_copies = (
            F.when(F.col("missing") <= 0, 0)
            .when(F.col("size") == 0, F.col("copies"))
            .otherwise(rounded_copies)
        )
        return with_shortfall.withColumn("extra", F.least(needed_copies, "copies"))

    def targets(self, sources: DataFrame) -> DataFrame:
        """Add ``weight`` and ``target`` to ``(source, source_size)`` using capped water-filling.

        The water *level* is the number of words per unit of weight. Each iteration clamps the sources
        that would exceed their cap, then recomputes the level for the others from the remaining budget.
        The level never decreases, and it has converged once an iteration clamps no new sources.
        """
        weighted = ScratchTable(self.weighting(sources)).rows
        weight = F.greatest(F.col("weight"), F.lit(0.0))
        max_words = F.col("source_size") * self.max_epochs
        level, prev_clamped_count = 0.0, None
        while True:
            is_clamped = weight * level >= max_words
            totals = weighted.agg(
                F.count_if(is_clamped).alias("clamped"),
                (
                    F.sum("source_size") * self.budget
                    - F.sum(F.when(is_clamped, max_words).otherwise(0))
                ).alias("left"),
                F.sum(F.when(~is_clamped, weight)).alias("open_weight"),
            ).first()
            if totals.clamped == prev_clamped_count or not totals.open_weight:
                return weighted.withColumn(
                    "target", F.least(weight * level, max_words.cast("double"))
                )
            level = max(level, totals.left / totals.open_weight)
            prev_clamped_count = totals.clamped


SOURCE_MIX = SourceMixer(
    round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2, seed=42
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Repeat or leave out documents so that sources meet their weights."
    )
    parser.add_argument("documents", help="Parquet table with doc_id, text and source")
    parser.add_argument("output", help="new folder for the mix")
    parser.add_argument(
        "--weight",
        nargs=2,
        action="append",
        required=True,
        metavar=("SOURCE", "WEIGHT"),
    )
    parser.add_argument(
        "--budget",
        type=float,
        default=1.0,
        help="size of the mix, as a multiple of the corpus",
    )
    parser.add_argument(
        "--max-epochs", type=int, default=2, help="most repetitions of a document"
    )
    parser.add_argument("--seed", type=int, default=0)
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("mixing")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    docs = ensure_parallelism(spark.read.parquet(args.documents))
    weighting = weights_by_source(
        {source: float(weight) for source, weight in args.weight}
    )
    SourceMixer(weighting, args.budget, args.max_epochs, args.seed).sample(
        docs
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
