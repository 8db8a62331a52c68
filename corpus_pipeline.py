"""Build a training mix from raw documents: toxicity filtering, exact and near deduplication, decontamination, mixing.

Each stage takes the Spark session, the output of the previous stage and the input data directory.
It returns a DataFrame with the same columns as its input, regardless of their names.

All stages treat null text as empty, process long text without truncation, and return empty output for empty input.
Texts with no words are duplicates of each other, so at most one reaches the mix. Repeated rows are also
duplicates. Deduplication prefers any non-null id to a null id, and a null source is treated as a separate source.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from notetriage.llm.corpus import ensure_parallelism
from notetriage.llm.decontamination import drop_contaminated
from notetriage.llm.exact_copies import drop_exact_duplicates
from notetriage.llm.mixing import SOURCE_MIX
from notetriage.llm.simhash import drop_near_duplicates
from notetriage.llm.toxicity import drop_toxic, is_held_out
from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.scratch import ScratchTable, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(ensure_parallelism(docs), labels.filter(~is_held_out()))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(ensure_parallelism(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=3, max_distance=2
    )


def without_test_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(ensure_parallelism(docs), benchmark)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target."""
    return SOURCE_MIX.sample(ensure_parallelism(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("decontamination", without_test_passages),
    ("source_mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    current_table = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            previous_table, current_table = current_table, scope.keep(
                ScratchTable(stage(spark, docs, sf_dir))
            )
        if previous_table:
            previous_table.drop()
        docs = current_table.rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus_pipeline")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    run(session, args.data).write.parquet(args.output)
