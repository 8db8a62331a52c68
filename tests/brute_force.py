"""Brute-force reference implementations of the computations that have no reference SQL query."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from functools import cache
from itertools import groupby

import numpy as np

from tests.comparison import run_sql


def rewrite(
    text: str | None, substitute: Callable[[str], str | None]
) -> tuple[str | None, int]:
    if text is None:
        return None, 0
    tokens = ["".join(chars) for _, chars in groupby(text, str.isalpha)]
    replacements = [
        substitute(token.lower()) if token.isalpha() else None for token in tokens
    ]
    return "".join(a if b is None else b for a, b in zip(tokens, replacements)), len(
        replacements
    ) - replacements.count(None)


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def correction(
    word: str, lexicon: Mapping[str, int], max_distance: int = 1
) -> str | None:
    if len(word) < 4 or word in lexicon:
        return None
    candidates = (
        entry for entry in lexicon if abs(len(entry) - len(word)) <= max_distance
    )
    ranked = sorted(
        (edit_distance(word, candidate), -lexicon[candidate], candidate)
        for candidate in candidates
    )
    return ranked[0][2] if ranked and ranked[0][0] <= max_distance else None


def count_ngrams(
    tokens: list[str], stop_words: Collection[str], max_tokens: int
) -> Counter:
    filtered_tokens = [token for token in tokens if token not in stop_words]
    spans = (
        (start, start + n)
        for n in range(1, max_tokens + 1)
        for start in range(len(filtered_tokens) - n + 1)
    )
    return Counter(" ".join(filtered_tokens[start:end]) for start, end in spans)


class Corpus:
    """Per-document labels and term counts, the input to the reference TF-IDF and logistic regression."""

    def __init__(self, data_dir: str, labels_sql: str, counts_sql: str):
        self.labels = dict(zip(*run_sql(labels_sql, data_dir).to_pydict().values()))
        self.counts: dict[int, dict[str, int]] = {key: {} for key in self.labels}
        for key, term, count in zip(
            *run_sql(counts_sql, data_dir).to_pydict().values()
        ):
            self.counts[key][term] = count
        self.examples = sorted(
            key for key, label in self.labels.items() if label in (0, 1)
        )

    def idf(
        self, keys: Collection[int] | None = None, max_tokens: int = 5
    ) -> dict[str, float]:
        keys = self.labels if keys is None else keys
        doc_freq = Counter(
            term
            for key in keys
            for term in self.counts[key]
            if term.count(" ") < max_tokens
        )
        return {
            term: math.log((1 + len(keys)) / (1 + n)) + 1
            for term, n in doc_freq.items()
        }

    def folds(self, keys: Collection[int]) -> dict[int, int]:
        keys_by_label = (
            sorted(key for key in keys if self.labels[key] == label) for label in (0, 1)
        )
        return {
            key: 5 * rank // len(stratum)
            for stratum in keys_by_label
            for rank, key in enumerate(stratum)
        }


class DesignMatrix:
    """The L2-normalized TF-IDF matrix of a corpus, plus a column of ones for the intercept."""

    def __init__(self, corpus: Corpus, idf: Mapping[str, float]):
        self.keys = list(corpus.labels)
        self.terms = list(idf)
        self.positive = np.array([corpus.labels[key] == 1 for key in self.keys])
        term_index = {term: col for col, term in enumerate(self.terms)}
        entries = []
        for row, key in enumerate(self.keys):
            tfidf = {
                term_index[term]: count * idf[term]
                for term, count in corpus.counts[key].items()
                if term in idf
            }
            norm = math.hypot(*tfidf.values())
            entries += [
                *((row, col, value / norm) for col, value in tfidf.items()),
                (row, len(idf), 1.0),
            ]
        self.rows, self.columns, self.values = map(np.array, zip(*entries))
        self.penalised = np.append(np.ones(len(idf)), 0.0)

    def margins(self, coefficients: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * coefficients[self.columns])

    def margin_by_key(self, coefficients: np.ndarray) -> dict[int, float]:
        return dict(zip(self.keys, self.margins(coefficients)))

    def costs(
        self, train_keys: Collection[int], c: float, balanced: bool = False
    ) -> np.ndarray:
        train_mask = np.isin(self.keys, list(train_keys))
        class_counts = np.where(
            self.positive,
            (train_mask & self.positive).sum(),
            (train_mask & ~self.positive).sum(),
        )
        return (
            c
            * train_mask
            * (train_mask.sum() / (2 * class_counts) if balanced else 1.0)
        )

    def objective(self, coefficients: np.ndarray, sample_weights: np.ndarray) -> float:
        losses = np.logaddexp(
            0, np.where(self.positive, -1, 1) * self.margins(coefficients)
        )
        return (self.penalised * coefficients**2).sum() / 2 + (
            sample_weights * losses
        ).sum()

    def optimum(self, sample_weights: np.ndarray) -> np.ndarray:
        """Minimize the objective with Newton's method, solving each step by conjugate gradients."""
        coefficients = np.zeros(len(self.penalised))
        for _ in range(100):
            probs = 1 / (1 + np.exp(-self.margins(coefficients)))
            gradient = self.penalised * coefficients + self._transposed(
                sample_weights * (probs - self.positive)
            )
            if np.abs(gradient).max() < 1e-7:
                return coefficients
            step = self._solve(sample_weights * probs * (1 - probs), gradient)
            while self.objective(coefficients - step, sample_weights) > self.objective(
                coefficients, sample_weights
            ) * (1 + 1e-12):
                step /= 2
            coefficients -= step
        raise AssertionError("Newton's method did not converge")

    def _transposed(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * row_values[self.rows])

    def _solve(self, curvature: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        solution = np.zeros_like(rhs)
        residual = rhs
        direction = rhs
        while (residual_sq_norm := (residual**2).sum()) > 1e-6 * (rhs**2).sum():
            hessian_product = self.penalised * direction + self._transposed(
                curvature * self.margins(direction)
            )
            step_size = residual_sq_norm / (direction * hessian_product).sum()
            solution = solution + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual**2).sum() / residual_sq_norm * direction
        return solution
