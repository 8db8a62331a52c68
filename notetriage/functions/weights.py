"""Numeric column expressions for TF-IDF and linear classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are rounded to this many decimals so that floating-point summation order never affects ranking.
RANKING_DECIMALS = 9


def smoothed_idf(document_frequency: Column, n_documents: int) -> Column:
    """Compute ``ln((1 + N) / (1 + df)) + 1``, so that a term found in every document has a nonzero weight."""
    return F.log(F.lit(1.0 + n_documents) / (document_frequency + 1)) + 1


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


def binarize_score(score: Column, threshold: float = 0.0) -> Column:
    """Return 1 if the score is strictly greater than the threshold, otherwise 0."""
    return (score > threshold).cast("int")


def round_for_ranking(score: Column) -> Column:
    """Round a score to remove floating-point noise."""
    return F.round(score, RANKING_DECIMALS)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to two decimals, or null if ``total`` is 0."""
    # Compute in whole basis points so that exact halves always round up.
    return F.floor(F.try_divide(20_000 * count + total, 2 * total)) / 100
