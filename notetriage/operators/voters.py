"""Estimate voter accuracy without ground truth using expectation-maximization (Dawid and Skene, 1979).

Each iteration estimates the voters' sensitivity and specificity from the current item posteriors (the
``belief`` column), then updates the posteriors from the votes. Items with the same votes from the same
voters (the same *ballot*) always share a posterior, so EM runs on ballot counts rather than on items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.operators.dictionaries import materialize_join_side
from notetriage.sources.scratch import ScratchTable, scratch_scope

DEFAULT_ITERATIONS = 100
# Prior accuracy of every voter, weighted as one pseudo-observation per class.
PRIOR_ACCURACY = 0.92
# Up to this many votes across the distinct ballots, EM runs on the driver using 8 MB arrays instead of DataFrames.
MAX_ARRAY_VOTES = 1_000_000

_RATES_SCHEMA = "voter long, n_votes long, sensitivity double, specificity double"
# Log odds are clipped to this magnitude to avoid overflow in exp().
_MAX_LOG_ODDS = 700.0


def estimate_voter_accuracy(
    votes: DataFrame,
    rounds: int = DEFAULT_ITERATIONS,
    prior: float = PRIOR_ACCURACY,
    max_array_votes: int = MAX_ARRAY_VOTES,
) -> DataFrame:
    """Run EM on ``(item, voter, vote)`` rows and return ``(voter, n_votes, sensitivity, specificity, accuracy)``.

    A voter is an integer or null, and votes 0 or 1 at most once per item. Each item's posterior is
    initialized to the mean of its votes, which are assumed to be conditionally independent given the
    true label. Empty input returns an empty DataFrame.
    """
    if rounds < 1 or not 0 < prior < 1:
        raise ConfigurationError(
            "Rating voters needs at least one round, and a prior between 0 and 1"
        )
    by_item = votes.groupBy("item").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("voter").cast("long").alias("voter"), "vote"))
        ).alias("ballot"),
        F.avg("vote").alias("belief"),
    )
    with scratch_scope() as scope:
        ballot_counts = by_item.groupBy("ballot", "belief").agg(F.count("*").alias("n"))
        ballots = ScratchTable(
            ballot_counts,
            n_votes=F.zeroifnull(F.sum(F.size("ballot"))),
            prevalence=_estimate_prevalence(),
        )
        if not ballots.totals["n_votes"]:
            rates, prevalence = (
                votes.sparkSession.createDataFrame([], _RATES_SCHEMA),
                0.0,
            )
        elif ballots.totals["n_votes"] <= max_array_votes:
            arrow_rates, prevalence = _run_em_in_memory(
                ballots.rows.toArrow(), rounds, prior
            )
            rates = votes.sparkSession.createDataFrame(arrow_rates, _RATES_SCHEMA)
        else:
            for _ in range(rounds - 1):
                previous_ballots, ballots = ballots, _update_posteriors(ballots, prior)
                previous_ballots.drop()
            rates, prevalence = (
                scope.keep(ScratchTable(_estimate_rates(ballots.rows, prior))).rows,
                ballots.totals["prevalence"],
            )
    return rates.withColumn(
        "accuracy",
        prevalence * F.col("sensitivity") + (1 - prevalence) * F.col("specificity"),
    )


def _estimate_prevalence() -> Column:
    return F.try_divide(F.sum(F.col("n") * F.col("belief")), F.sum("n"))


def _estimate_rates(ballots: DataFrame, prior: float) -> DataFrame:
    def estimate_rate(label: int, label_probability: Column) -> Column:
        weight = F.col("n") * label_probability
        return (prior + F.sum(weight * (F.col("vote") == label).cast("int"))) / (
            1 + F.sum(weight)
        )

    posterior = F.col("belief")
    by_voter = ballots.select("n", "belief", F.inline("ballot")).groupBy("voter")
    rates = estimate_rate(1, posterior).alias("sensitivity"), estimate_rate(
        0, 1 - posterior
    ).alias("specificity")
    return by_voter.agg(F.sum("n").alias("n_votes"), *rates)


def _update_posteriors(ballots: ScratchTable, prior: float) -> ScratchTable:
    sensitivity = F.col("sensitivity")
    specificity = F.col("specificity")
    prevalence = ballots.totals["prevalence"]
    likelihood_ratio = F.when(
        F.col("vote") == 1, sensitivity / (1 - specificity)
    ).otherwise((1 - sensitivity) / specificity)
    log_ratio = F.least(
        F.greatest(F.sum(F.log(likelihood_ratio)), F.lit(-_MAX_LOG_ODDS)),
        F.lit(_MAX_LOG_ODDS),
    )
    posterior = prevalence / (prevalence + (1 - prevalence) * F.exp(-log_ratio))
    with scratch_scope() as scope:
        rates = materialize_join_side(
            _estimate_rates(ballots.rows, prior).withColumnRenamed("voter", "rated")
        )
        votes = ballots.rows.select("ballot", "n", F.inline("ballot"))
        by_ballot = votes.join(
            rates, F.col("voter").eqNullSafe(F.col("rated"))
        ).groupBy("ballot", "n")
        return scope.keep(
            ScratchTable(
                by_ballot.agg(posterior.alias("belief")),
                prevalence=_estimate_prevalence(),
            )
        )


def _run_em_in_memory(
    ballots: pa.Table, rounds: int, prior: float
) -> tuple[pa.Table, float]:
    vote_lists = ballots["ballot"].combine_chunks()
    voters = (
        vote_lists.flatten().field("voter").dictionary_encode(null_encoding="encode")
    )
    ballot_idx = pc.list_parent_indices(vote_lists).to_numpy()
    voter_idx = voters.indices.to_numpy()
    is_positive = vote_lists.flatten().field("vote").to_numpy() == 1
    n_items = ballots["n"].to_numpy()
    posterior = ballots["belief"].to_numpy()

    def estimate_rate(
        matches_label: np.ndarray, label_probability: np.ndarray
    ) -> np.ndarray:
        weights = (n_items * label_probability)[ballot_idx]
        return (prior + np.bincount(voter_idx, weights * matches_label)) / (
            1 + np.bincount(voter_idx, weights)
        )

    for _ in range(rounds):
        prevalence = float(np.average(posterior, weights=n_items))
        sensitivity = estimate_rate(is_positive, posterior)
        specificity = estimate_rate(~is_positive, 1 - posterior)
        pos_log_ratio = np.log(sensitivity / (1 - specificity))
        neg_log_ratio = np.log((1 - sensitivity) / specificity)
        log_ratio = np.bincount(
            ballot_idx,
            np.where(is_positive, pos_log_ratio[voter_idx], neg_log_ratio[voter_idx]),
        )
        posterior = prevalence / (
            prevalence
            + (1 - prevalence) * np.exp(-log_ratio.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        )
    n_votes = np.bincount(voter_idx, n_items[ballot_idx]).astype(np.int64)
    columns = {
        "voter": voters.dictionary,
        "n_votes": n_votes,
        "sensitivity": sensitivity,
        "specificity": specificity,
    }
    return pa.table(columns), prevalence
