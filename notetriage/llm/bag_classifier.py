"""Logistic regression on bag-of-words features, trained with soft (probability) labels.

The feature space is small enough to aggregate the full Hessian in each pass over the data, so Newton's
method converges in one or two dozen passes regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notetriage.errors import TrainingError
from notetriage.llm import ragged
from notetriage.sources.scratch import ScratchTable, scratch_scope

# Training stops once the expected relative loss reduction is below the tolerance. Failing to converge is an error.
_TOLERANCE, _MAX_PASSES = 1e-4, 200
_BAGS_PER_TASK = 50_000
_PRODUCTS_PER_CHUNK = 1 << 20


@dataclass(frozen=True, eq=False)
class BagOfWordsClassifier:
    """Binary classifier over bags: arrays of feature indexes, with duplicates. Counts are L2-normalised."""

    # One weight per feature, followed by the intercept.
    weights: np.ndarray
    passes: int

    @classmethod
    def fit(
        cls, examples: DataFrame, n_features: int, penalty: float
    ) -> BagOfWordsClassifier | None:
        """Minimise the log loss on ``(bag, probability)`` with the L2 term ``penalty * ||weights||^2 / 2``.

        Identical bags are aggregated first. Returns ``None`` if there are no examples.
        """
        # Rounding the sums and fixing the row order make training deterministic.
        aggregated = examples.groupBy("bag").agg(
            F.round(F.sum("probability"), 6), F.count("*")
        )
        with scratch_scope():
            bag_table = ScratchTable(
                aggregated.toDF("bag", "positive", "n"), count=F.count("*")
            )
            if not bag_table.totals["count"]:
                return None
            n_partitions = math.ceil(bag_table.totals["count"] / _BAGS_PER_TASK)
            bags = ScratchTable(
                bag_table.rows.repartition(n_partitions).sortWithinPartitions("bag")
            ).rows
            weights, step, best_loss = (
                np.zeros(n_features + 1),
                np.zeros(n_features + 1),
                math.inf,
            )
            for n_passes in range(1, _MAX_PASSES):
                loss, gradient, hessian = _compute_loss_and_derivatives(
                    bags, weights + step, penalty
                )
                if loss > best_loss:
                    step /= 2
                    continue
                weights, step, best_loss = (
                    weights + step,
                    -np.linalg.solve(hessian, gradient),
                    loss,
                )
                if -gradient @ step / 2 < _TOLERANCE * loss:
                    return cls(weights + step, n_passes)
        raise TrainingError(f"The classifier did not converge in {_MAX_PASSES} passes")

    def probability(self, bag: Column | str) -> Column:
        weights = self.weights

        @F.arrow_udf("double")
        def probability(bags: pa.Array) -> pa.Array:
            rows, features, values = _entries(bags, len(weights))
            return pa.array(_sigmoid(np.bincount(rows, values * weights[features])))

        return probability(bag)


def _compute_loss_and_derivatives(
    bags: DataFrame, weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the regularised loss, gradient and Hessian. At most one row per feature pair is collected."""
    dim = len(weights)
    partial_sums = bags.mapInArrow(
        partial(sum_derivatives, weights=weights), "cell long, value double"
    )
    cells, values = (
        column.to_numpy()
        for column in partial_sums.groupBy("cell").sum("value").toArrow().columns
    )
    upper, gradient, (loss,) = np.split(
        np.bincount(cells, values, dim * dim + dim + 1), [dim * dim, -1]
    )
    upper = upper.reshape(dim, dim)
    hessian = upper + np.triu(upper, 1).T + penalty * np.eye(dim)
    return loss + penalty * weights @ weights / 2, gradient + penalty * weights, hessian


def sum_derivatives(
    batches: Iterable[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sums as sparse ``(cell, value)`` rows: Hessian upper triangle, gradient, then loss."""
    dim = len(weights)
    upper = np.zeros(dim * dim)
    gradient = np.zeros(dim)
    loss = 0.0
    for batch in batches:
        rows, features, values = _entries(batch["bag"], dim)
        positive = batch["positive"].to_numpy()
        n = batch["n"].to_numpy()
        margins = np.bincount(rows, values * weights[features])
        loss += n @ np.logaddexp(0, margins) - positive @ margins
        gradient += np.bincount(
            features, values * (n * _sigmoid(margins) - positive)[rows], dim
        )
        weighted_values = values * (n * _sigmoid(margins) * _sigmoid(-margins))[rows]
        pair_counts = np.searchsorted(rows, rows, "right") - np.arange(len(rows))
        for chunk in ragged.slice_by_size(pair_counts, _PRODUCTS_PER_CHUNK):
            indexes = np.arange(chunk.start, chunk.stop)
            left = np.repeat(indexes, pair_counts[chunk])
            right = ragged.concat_ranges(indexes, pair_counts[chunk])
            upper += np.bincount(
                features[left] * dim + features[right],
                weighted_values[left] * values[right],
                len(upper),
            )
    sums = np.concatenate([upper, gradient, [loss]])
    yield pa.record_batch({"cell": np.flatnonzero(sums), "value": sums[sums != 0]})


def _entries(bags: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectorise bags as sorted COO arrays ``(rows, features, values)``. Each row ends with a 1 for the intercept."""
    items, lengths = ragged.flat_items(bags)
    row_starts = np.arange(len(bags)) * dim
    cells, counts = np.unique(
        np.append(np.repeat(row_starts, lengths) + items, row_starts + dim - 1),
        return_counts=True,
    )
    rows, features = np.divmod(cells, dim)
    is_feature = features < dim - 1
    norms = np.sqrt(np.bincount(rows, is_feature * counts**2))
    return rows, features, counts / np.where(is_feature, norms[rows], 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
