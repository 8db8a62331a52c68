"""Train/test splits, folds and class weights, all independent of partitioning and row order."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notetriage.operators.ordering import with_position
from notetriage.settings import LABELS

SPLIT_SEED = 4
TEST_FRACTION = 0.3
N_FOLDS = 5


def filter_valid_labels(df: DataFrame) -> DataFrame:
    """Return the rows whose ``label`` is 0 or 1."""
    return df.filter(F.col("label").isin(*LABELS))


def with_train_test_split(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split``: 'test' for ``test_fraction`` of the rows, rounded up, and 'train' for the rest.

    Rows are ordered by a seeded hash of ``example_id``. The split is not stratified by label.
    """
    shuffled_df = with_position(
        examples, [F.xxhash64(F.lit(seed), "example_id"), "example_id"]
    )
    ratio = Fraction(test_fraction).limit_denominator(1_000_000)
    is_test = (
        F.col("position") * ratio.denominator < F.col("group_size") * ratio.numerator
    )
    split = F.when(is_test, "test").otherwise("train")
    return shuffled_df.select(*examples.columns, split.alias("split"))


def with_folds(examples: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a stratified ``fold`` by splitting each label's rows evenly in ``example_id`` order."""
    ranked_df = with_position(examples, ["example_id"], by=["label"])
    fold = F.floor(F.col("position") * n_folds / F.col("group_size")).cast("int")
    return ranked_df.select(*examples.columns, fold.alias("fold"))


def compute_balanced_class_weights(examples: DataFrame) -> DataFrame:
    """Compute a weight for each label present so that every class has the same total weight."""
    class_counts = F.array(
        *(
            F.struct(
                F.lit(label).alias("label"),
                F.count_if(F.col("label") == label).alias("n"),
            )
            for label in LABELS
        )
    )
    counts_df = filter_valid_labels(examples).agg(
        F.count("*").alias("total"),
        F.filter(class_counts, lambda class_count: class_count["n"] > 0).alias(
            "classes"
        ),
    )
    return counts_df.select("*", F.inline("classes")).select(
        "label",
        F.col("n").alias("n_examples"),
        (F.col("total") / (F.col("n") * F.size("classes"))).alias("weight"),
    )
