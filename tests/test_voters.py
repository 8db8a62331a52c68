"""Test voter accuracy estimates against a pure-Python reference implementation and simulated ground truth."""

import math
import random
from statistics import mean

import pytest

from notetriage.errors import ConfigurationError
from notetriage.operators.voters import estimate_voter_accuracy
from notetriage.queries import evaluation
from tests.comparison import run_sql

VOTE_SCHEMA = "item long, voter long, vote int"


def rated(votes, num_iterations):
    votes_by_item, votes_by_voter = {}, {}
    for item, voter, vote in votes:
        votes_by_item.setdefault(item, []).append((voter, vote))
        votes_by_voter.setdefault(voter, []).append((item, vote))
    posteriors = {
        item: mean(vote for _, vote in item_votes)
        for item, item_votes in votes_by_item.items()
    }

    def estimate_rate(voter_votes, label):
        weighted_votes = [
            (posteriors[item] if label else 1 - posteriors[item], vote)
            for item, vote in voter_votes
        ]
        return (0.92 + sum(w for w, vote in weighted_votes if vote == label)) / (
            1 + sum(w for w, _ in weighted_votes)
        )

    def likelihood(item_votes, label):
        return math.prod(
            rates[voter][label] if vote == label else 1 - rates[voter][label]
            for voter, vote in item_votes
        )

    for _ in range(num_iterations):
        prior = mean(posteriors.values())
        rates = {
            voter: (estimate_rate(voter_votes, 0), estimate_rate(voter_votes, 1))
            for voter, voter_votes in votes_by_voter.items()
        }
        for item, item_votes in votes_by_item.items():
            joint_pos = prior * likelihood(item_votes, 1)
            joint_neg = (1 - prior) * likelihood(item_votes, 0)
            posteriors[item] = joint_pos / (joint_pos + joint_neg)
    return {
        voter: pytest.approx(
            (
                len(votes_by_voter[voter]),
                sensitivity,
                specificity,
                prior * sensitivity + (1 - prior) * specificity,
            ),
            rel=1e-9,
        )
        for voter, (specificity, sensitivity) in rates.items()
    }


def collect_by_voter(df):
    return {row[0]: row[1:] for row in df.collect()}


@pytest.fixture(scope="module")
def simulated():
    """Return simulated votes and each voter's true specificity and sensitivity."""
    rng = random.Random(1)
    true_rates = {None: (0.97, 0.95), 1: (0.9, 0.6), 2: (0.7, 0.9), 3: (0.85, 0.85)}
    votes = []
    for item in range(1500):
        label = int(rng.random() < 0.4)
        voters = [None, *rng.sample([1, 2, 3], rng.randint(2, 3))]
        votes += [
            (
                item,
                voter,
                label if rng.random() < true_rates[voter][label] else 1 - label,
            )
            for voter in voters
        ]
    return votes, true_rates


@pytest.mark.parametrize(
    "folder", ["awkward_dir", pytest.param("medium_dir", marks=pytest.mark.thorough)]
)
def test_reviewer_error_rates_match_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    votes = zip(*run_sql(evaluation.VOTES_SQL, data_dir).to_pydict().values())
    assert collect_by_voter(evaluation.reviewer_error_rates(spark, data_dir)) == rated(
        votes, 100
    )


def test_recovers_true_rates_without_ground_truth_labels(frame, simulated):
    votes, true_rates = simulated
    estimates_df = estimate_voter_accuracy(
        frame(votes, VOTE_SCHEMA).coalesce(2)
    ).select("voter", "specificity", "sensitivity")
    assert collect_by_voter(estimates_df) == {
        voter: pytest.approx(rates, abs=0.05) for voter, rates in true_rates.items()
    }


def test_matches_reference_when_votes_exceed_array_limit(frame, simulated):
    votes = simulated[0][:300]
    assert collect_by_voter(
        estimate_voter_accuracy(
            frame(votes, VOTE_SCHEMA).coalesce(2), 3, max_array_votes=0
        )
    ) == rated(votes, 3)


@pytest.mark.parametrize("votes", [[], [(1, 5, 1), (2, 5, 1)], [(1, None, 0)]])
def test_handles_empty_or_single_class_votes_and_rejects_zero_rounds(frame, votes):
    assert collect_by_voter(estimate_voter_accuracy(frame(votes, VOTE_SCHEMA))) == (
        rated(votes, 100) if votes else {}
    )
    with pytest.raises(ConfigurationError):
        estimate_voter_accuracy(frame(votes, VOTE_SCHEMA), rounds=0)
