"""Score text toxicity using weak supervision (Ratner et al., "Snorkel", 2017).

Simple labeling functions (LFs) are applied to every document. A generative label model estimates
their accuracies and correlations from their votes, and assigns each document a probability of being
toxic. A linear classifier is trained on these soft labels. It weighs each cue against the text
length, so it also handles cases that fall between the LF thresholds.

The label model treats the class as a latent variable. Given the class, each LF fires with a
probability that may also depend on one other LF, so redundant LFs are not double-counted.
Expectation-maximization (EM) estimates the probabilities and learns the dependencies as a Chow-Liu
forest over conditional mutual information. It needs only the frequency of each vote pattern: a single
aggregation that returns at most three rows per pattern, regardless of corpus size.

Ground-truth labels are used to learn corpus-specific toxic vocabulary and to fix the class of labeled
documents during training. A document's score depends only on its text.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.llm.bag_classifier import BagOfWordsClassifier
from notetriage.llm.corpus import document_key, ensure_parallelism, text_or_empty
from notetriage.llm.cues import (
    ALL_LEXICONS,
    LEXICON_NAMES,
    PATTERNS,
    BUILTIN_LEXICONS,
    Lexicons,
)
from notetriage.operators.dictionaries import materialize_join_side
from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.scratch import ScratchTable

THRESHOLD = 0.5

# Each count feature has a reserved index; cue words are hashed into the remaining indices.
_NUM_FEATURES = 1 << 10
_L2_PENALTY = 0.01
_WORDS_PER_LENGTH_TOKEN = 50
_NUM_BIAS_TOKENS = 4

MAX_LABELING_FUNCTIONS = 18

# Priors, each with a pseudo-count of one document: an LF's firing rates on its own class and on the
# other class, and the proportion of class 1.
_PRIOR_RATES = (0.3, 0.01)
_PRIOR_SHARE = 0.1
# While class estimates are still poor, any two LFs look dependent, and an accepted dependency tends
# to persist. The per-row mutual information threshold therefore starts high and decays each iteration.
_FIRST_INFORMATION, _INFORMATION_DECAY = 0.2, 0.85
_MAX_PASSES = 300
_TOLERANCE = 1e-6


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    _, scores = fit_and_score(ensure_parallelism(docs), labels.filter(~is_held_out()))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def is_held_out() -> Column:
    """Return true for the 20% of documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    lexicons: Lexicons
    label_model: LabelModel
    # None if the corpus was empty, in which case scoring falls back to the label model.
    classifier: BagOfWordsClassifier | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, key)`` for each row of any documents DataFrame."""
        return self.score_evidence(self.lexicons.evidence(_select_texts(docs)))

    def score_evidence(self, evidence: DataFrame) -> DataFrame:
        score = (
            self.classifier.probability(_build_feature_bag())
            if self.classifier
            else self.label_model.posterior()
        )
        return evidence.select("key.doc_id", score.alias("score"), "key")


def fit_and_score(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> tuple[ToxicityModel, DataFrame]:
    """Train on ``docs`` and ``labels (doc_id, toxic)``, and return the model and its scores for ``docs``.

    The lexicons are learned from a deterministic sample of at most ``max_examples`` labeled documents.
    The label model and the classifier are trained on all documents.

    Every row gets a score in [0, 1], and identical texts get identical scores. Null text is treated as
    empty, and long text is not truncated. Labels that are not 0 or 1, have a null ID, or conflict with
    another label are ignored; if none remain, scoring relies on the built-in lexicons and patterns.
    Other columns are ignored, and empty input produces no scores.
    """
    valid_labels = materialize_join_side(_filter_valid_labels(labels, docs))
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = _select_texts(docs)
    labeled_texts = texts.join(
        F.broadcast(sample), texts["key.doc_id"] == sample["doc_id"]
    )
    examples = ScratchTable(labeled_texts.select("key", "text", "toxic").distinct())
    lexicons = Lexicons(examples.rows)
    examples.drop()

    unlabeled_evidence = lexicons.evidence(texts).withColumn(
        "doc_id", F.col("key.doc_id")
    )
    evidence = ScratchTable(
        unlabeled_evidence.join(valid_labels, "doc_id", "left").drop("doc_id")
    ).rows
    label_model = fit_label_model(evidence, voters(), F.col("toxic"))
    training_df = evidence.select(
        _build_feature_bag(), F.coalesce("toxic", label_model.posterior())
    ).toDF("bag", "probability")
    model = ToxicityModel(
        lexicons,
        label_model,
        BagOfWordsClassifier.fit(training_df, _NUM_FEATURES, _L2_PENALTY),
    )
    return model, model.score_evidence(evidence)


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``fit_and_score`` scores below ``threshold``, preserving all columns."""
    _, scores = fit_and_score(docs, labels)
    toxic_keys = materialize_join_side(
        scores.filter(F.col("score") >= threshold).select("key").distinct()
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed_docs.join(toxic_keys, "key", "left_anti").select("row.*")


def _filter_valid_labels(labels: DataFrame, docs: DataFrame) -> DataFrame:
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").try_cast("double")
    )
    mean_labels = (
        typed_labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("toxic"))
    )
    matched_labels = mean_labels.join(
        docs.select(F.col("doc_id").cast("long")), "doc_id", "left_semi"
    )
    return matched_labels.filter(F.col("toxic").isin(0, 1)).withColumn(
        "toxic", F.col("toxic").cast("int")
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), F.make_valid_utf8(text_or_empty()).alias("text"))


def _build_feature_bag() -> Column:
    """Build the classifier's bag of feature indices: hit counts, text length, bias and hashed cue words."""
    hits = (F.col("hits")[name] for name in (*LEXICON_NAMES, *PATTERNS))
    counts = [
        *hits,
        F.col("n_words") / _WORDS_PER_LENGTH_TOKEN,
        F.lit(_NUM_BIAS_TOKENS),
    ]
    count_features = (
        F.array_repeat(F.lit(feature), count.cast("int"))
        for feature, count in enumerate(counts)
    )
    cue_features = F.transform(
        "cues",
        lambda cue: (
            len(counts) + F.pmod(F.xxhash64(cue), _NUM_FEATURES - len(counts))
        ).cast("int"),
    )
    return F.concat(*count_features, F.sort_array(cue_features))


def voters() -> list[LabelingFunction]:
    """Return the LFs over ``hits`` and ``n_words``. Density thresholds allow for chance hits in long texts."""

    def hit_count(name: str) -> Column:
        return F.col("hits")[name]

    def exceeds_density(name: str, words_per_hit: int) -> Column:
        return hit_count(name) > 1 + F.col("n_words") / words_per_hit

    return [
        *(
            LabelingFunction(name, 1, hit_count(name) > 0)
            for name in (*BUILTIN_LEXICONS, *PATTERNS)
        ),
        LabelingFunction(
            "repeated_abuse", 1, sum(map(hit_count, BUILTIN_LEXICONS)) > 1
        ),
        LabelingFunction("sure_words", 1, exceeds_density("sure_words", 400)),
        LabelingFunction("many_sure_words", 1, exceeds_density("sure_words", 150)),
        LabelingFunction("likely_words", 1, exceeds_density("likely_words", 150)),
        LabelingFunction("stems", 1, exceeds_density("stems", 150)),
        LabelingFunction("many_cues", 1, exceeds_density(ALL_LEXICONS, 150)),
        LabelingFunction("very_many_cues", 1, exceeds_density(ALL_LEXICONS, 75)),
        LabelingFunction("few_cues", 0, ~exceeds_density(ALL_LEXICONS, 400)),
        LabelingFunction(
            "no_cue", 0, sum(map(hit_count, (ALL_LEXICONS, *PATTERNS))) == 0
        ),
    ]


@dataclass(frozen=True, eq=False)
class LabelingFunction:
    """A rule that votes for ``label`` when ``fires`` is true and abstains otherwise."""

    name: str
    label: int
    fires: Column


@dataclass(frozen=True, eq=False)
class LabelModel:
    voters: Sequence[LabelingFunction]
    # Prior probability of class 1.
    share: float
    # Index of each LF's parent in the dependency forest, or -1 for a root.
    parents: np.ndarray
    # Firing probabilities, indexed by LF, class and whether the parent fires.
    rates: np.ndarray
    # Estimated fraction of correct votes for each LF that fires at least once.
    accuracies: dict[str, float]
    # Within-class vote correlation for each dependent pair of LFs.
    correlations: dict[tuple[str, str], float]

    def posterior(self) -> Column:
        """Return the posterior probability of class 1 given a row's votes."""
        votes = [lf.fires.cast("int") for lf in self.voters]
        log_odds = F.lit(float(np.log(self.share / (1 - self.share))))
        for vote, parent, log_ratios in zip(
            votes, self.parents, _log_likelihood_ratios(self.rates)
        ):
            log_odds += F.lit(log_ratios.ravel().tolist())[
                vote + 2 * votes[parent] if parent >= 0 else vote
            ]
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    df: DataFrame, lfs: Sequence[LabelingFunction], known_label: Column
) -> LabelModel:
    """Fit the label model to all rows' votes using EM. ``known_label`` is the row's class, or null if unlabeled."""
    if len(lfs) > MAX_LABELING_FUNCTIONS:
        raise ConfigurationError(
            f"A label model takes at most {MAX_LABELING_FUNCTIONS} voters"
        )
    vote_mask = sum(
        F.shiftleft(lf.fires.cast("int"), index) for index, lf in enumerate(lfs)
    )
    pattern_counts = df.groupBy(
        vote_mask.alias("ballot"), F.coalesce(known_label, F.lit(-1)).alias("known")
    ).count()
    sorted_counts = pattern_counts.toArrow().sort_by(
        [("ballot", "ascending"), ("known", "ascending")]
    )
    vote_masks, known_labels, counts = (
        column.to_numpy() for column in sorted_counts.columns
    )
    votes = vote_masks[:, None] >> np.arange(len(lfs)) & 1
    lf_labels = np.array([lf.label for lf in lfs])

    soft_majority_vote = (votes @ lf_labels + _PRIOR_SHARE) / (votes.sum(axis=1) + 1)
    soft_labels = np.where(known_labels < 0, soft_majority_vote, known_labels)
    bic_penalty = np.log(counts.sum() + 2)
    for iteration in range(_MAX_PASSES):
        min_gain = max(
            counts.sum() * _FIRST_INFORMATION * _INFORMATION_DECAY**iteration,
            bic_penalty,
        )
        weights = np.stack([1 - soft_labels, soft_labels]) * counts
        joint_counts = _expected_joint_counts(votes, weights)
        class_prior = (weights[1].sum() + _PRIOR_SHARE) / (counts.sum() + 1)
        parents = _learn_dependency_forest(joint_counts, min_gain)
        rates = _estimate_firing_rates(joint_counts, parents, lf_labels)
        log_ratios = _log_likelihood_ratios(rates)[
            np.arange(len(lfs)), votes[:, parents] * (parents >= 0), votes
        ]
        posterior = 1 / (
            1 + (1 - class_prior) / class_prior * np.exp(-log_ratios.sum(axis=1))
        )
        prev_soft_labels = soft_labels
        soft_labels = np.where(known_labels < 0, posterior, known_labels)
        if (
            min_gain == bic_penalty
            and np.abs(soft_labels - prev_soft_labels).max(initial=0) < _TOLERANCE
        ):
            break

    vote_counts = weights @ votes
    accuracies = {
        lf.name: float(vote_counts[lf.label, index] / vote_counts[:, index].sum())
        for index, lf in enumerate(lfs)
        if votes[:, index].any()
    }
    correlations = {
        (lfs[parent].name, lfs[child].name): _pooled_correlation(
            joint_counts[:, parent, child]
        )
        for child, parent in enumerate(parents)
        if parent >= 0
    }
    return LabelModel(lfs, float(class_prior), parents, rates, accuracies, correlations)


def _expected_joint_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return expected row counts, indexed by (class, LF i, LF j, whether i fires, whether j fires)."""
    indicators = np.hstack([1 - votes, votes]).astype(float)
    counts = np.stack(
        [(indicators.T * class_weights) @ indicators for class_weights in weights]
    )
    num_lfs = votes.shape[1]
    return counts.reshape(2, 2, num_lfs, 2, num_lfs).transpose(0, 2, 4, 1, 3)


def _learn_dependency_forest(joint_counts: np.ndarray, min_gain: float) -> np.ndarray:
    """Return each LF's parent in the Chow-Liu forest. An edge's log-likelihood gain must exceed ``min_gain``."""
    marginal_product = joint_counts.sum(axis=4, keepdims=True) * joint_counts.sum(
        axis=3, keepdims=True
    )
    observed = joint_counts * joint_counts.sum(axis=(3, 4), keepdims=True)
    ratio = np.divide(
        observed,
        marginal_product,
        out=np.ones_like(marginal_product),
        where=(observed > 0) & (marginal_product > 0),
    )
    gain = (joint_counts * np.log(ratio)).sum(axis=(0, 3, 4)) - min_gain

    parents = np.full(len(gain), -1)
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gain, -1))
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node, improved]
    return parents


def _estimate_firing_rates(
    joint_counts: np.ndarray, parents: np.ndarray, lf_labels: np.ndarray
) -> np.ndarray:
    rates = np.empty((len(parents), 2, 2))
    for child, parent in enumerate(parents):
        marginal_counts = joint_counts[:, child, child].sum(axis=1, keepdims=True)
        prior = np.where(np.arange(2)[:, None] == lf_labels[child], *_PRIOR_RATES)
        rates[child] = marginal_rates = (marginal_counts[..., 1] + prior) / (
            marginal_counts.sum(axis=2) + 1
        )
        if parent >= 0:
            pair_counts = joint_counts[:, parent, child]
            rates[child] = (pair_counts[..., 1] + marginal_rates) / (
                pair_counts.sum(axis=2) + 1
            )
    return np.clip(rates, 1e-12, 1 - 1e-12)


def _log_likelihood_ratios(rates: np.ndarray) -> np.ndarray:
    """Return contributions to the log odds of class 1, indexed by (LF, whether its parent fires, whether it fires)."""
    log_likelihoods = np.log(np.stack([1 - rates, rates], axis=-1))
    return log_likelihoods[:, 1] - log_likelihoods[:, 0]


def _pooled_correlation(counts: np.ndarray) -> float:
    """Compute the pooled within-class correlation of two LFs from one 2x2 contingency table per class."""
    class_totals = np.maximum(counts.sum(axis=(1, 2)), 1e-12)
    sum_squares_x, sum_squares_y = (
        counts.sum(axis=axis).prod(axis=1) / class_totals for axis in (2, 1)
    )
    return float(
        (np.linalg.det(counts) / class_totals).sum()
        / np.sqrt(sum_squares_x.sum() * sum_squares_y.sum())
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Drop the documents that a weakly supervised model finds toxic."
    )
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument(
        "labels", help="Parquet table with doc_id and toxic, for some of the documents"
    )
    parser.add_argument("output", help="new folder for the documents that stay")
    parser.add_argument(
        "--threshold",
        type=float,
        default=THRESHOLD,
        help="lowest score that is dropped",
    )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("toxicity")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    docs = ensure_parallelism(spark.read.parquet(args.documents))
    labels = spark.read.parquet(args.labels)
    drop_toxic(docs, labels, args.threshold).write.parquet(args.output)


if __name__ == "__main__":
    main()
