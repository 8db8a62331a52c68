"""Tests for the label model on simulated votes and the toxicity classifier on synthetic held-out texts."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from notetriage.llm.corpus import document_key, text_or_empty
from notetriage.llm.cues import Lexicons, with_near_duplicate_weights
from notetriage.llm.toxicity import (
    LabelingFunction,
    drop_toxic,
    fit_and_score,
    fit_label_model,
    toxicity_scores,
)
from tests.llm import brute_force, made_up
from tests.llm.brute_force import bag

LABEL_SCHEMA = "doc_id long, toxic int"
# Invented slurs that appear in no built-in lexicon, so the model has to learn them.
SLURS = [f"grawl{suffix}" for suffix in ("ix", "ax", "ox", "ump")] + ["zib", "quorp"]


def written(rng, n_words, n_slurs, slurs=SLURS):
    words = made_up.generate_text(rng, n_words).split(" ") + rng.choices(
        slurs, k=n_slurs
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def corpus():
    """Return ``(doc_id, text, toxic)`` rows. Long clean texts quote a slur; one toxic text has many near-duplicates."""
    rng = random.Random(8)
    lengths = [rng.choice([8, 40, 100, 250, 900]) for _ in range(500)]
    toxic = [
        written(rng, n, 2 + n // 50, rng.choice([SLURS, ["Idiot,", "moron", "“scum”"]]))
        for n in lengths[:80]
    ]
    base_text = f"{toxic[0]} {written(random.Random(0), 200, 5)} harmless bystander"
    toxic += [made_up.edited(rng, base_text, 1) for _ in range(40)]
    clean = [written(rng, n, n // 800) for n in lengths[80:]]
    return [(n, text, int(n < len(toxic))) for n, text in enumerate(toxic + clean)]


@pytest.fixture(scope="module")
def fitted(frame, corpus):
    labels = [(n, toxic) for n, _, toxic in corpus if n % 2]
    labels += [(None, 1), (0, None), (2, 7), (200, 0), (200, 1), (10**6, 1), labels[0]]
    docs = frame([row[:2] for row in corpus], "doc_id long, text string").coalesce(2)
    return fit_and_score(
        docs, frame(labels, LABEL_SCHEMA).coalesce(1), max_examples=250
    )


def test_label_model_estimates_accuracies_and_detects_correlated_functions(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    y_true = rng.random(20_000) < 0.3
    rates = {
        "sharp": (0.7, 0.02),
        "fair": (0.6, 0.1),
        "poor": (0.5, 0.3),
        "against": (0.1, 0.8),
    }
    votes = {
        name: rng.random(len(y_true)) < np.where(y_true, *pair)
        for name, pair in rates.items()
    }
    votes["parrot"] = votes["poor"] ^ (rng.random(len(y_true)) < 0.03)
    labeling_functions = [
        LabelingFunction(name, int(name != "against"), F.col(name)) for name in votes
    ]
    pq.write_table(pa.table(votes), tmp_path / "votes.parquet")
    votes_df = spark.read.parquet(str(tmp_path))
    model = fit_label_model(votes_df, labeling_functions, F.lit(None).cast("int"))

    true_accuracies = {
        lf.name: np.mean(y_true[votes[lf.name]] == lf.label)
        for lf in labeling_functions
    }
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    ((pair, correlation),) = model.correlations.items()
    assert (set(pair), round(correlation, 1)) == ({"poor", "parrot"}, 0.9)
    assert votes_df.agg(F.avg(model.posterior())).first()[0] == pytest.approx(
        0.3, abs=0.02
    )


def test_classifies_held_out_documents(fitted, corpus):
    scores = dict(fitted[1].select("doc_id", "score").collect())
    assert len(scores) == len(corpus)
    assert sum((scores[n] >= 0.5) != toxic for n, _, toxic in corpus[::2]) <= 2


def test_learns_slurs_but_not_benign_words_from_near_duplicates(fitted):
    learned = {row.cue for row in fitted[0].lexicons.learned.collect()}
    assert {"grawl*", "zib", "quorp"} <= learned
    assert not {"harmless", "bystander"} & learned


def test_score_depends_only_on_text(fitted, docs, rows):
    scored = fitted[0].score(docs).collect()
    assert bag([row[:1] for row in scored]) == bag([row[:1] for row in rows])
    assert all(0 <= row.score < 0.5 for row in scored)
    assert len({(row.key.text_hash, row.score) for row in scored}) == len(
        {row[1] or "" for row in rows}
    )


def test_uses_builtin_labeling_functions_without_labels(docs, rows, frame):
    toxic_texts = [
        "You are such an idiot, you worthless clown!!!",
        "Shut up, moron. Nobody likes you, loser.",
        "Stupid scum.",
    ]
    toxic_df = frame(
        [
            (None, text, None, *range(len(made_up.CONFLICTING_COLUMNS)))
            for text in toxic_texts * 2
        ],
        made_up.SCHEMA,
    )
    assert bag(drop_toxic(docs.union(toxic_df), frame([], LABEL_SCHEMA))) == bag(rows)


def test_drop_toxic_handles_empty_input(no_docs, frame):
    filtered_df = drop_toxic(no_docs, frame([(1, 1)], LABEL_SCHEMA))
    assert (filtered_df.columns, filtered_df.collect()) == (no_docs.columns, [])


def tokenize_words(text):
    return re.findall(r"\w+", text.lower())


def compute_duplicate_weights(corpus):
    """Weight each text by the inverse size of its near-duplicate cluster, using all-pairs Jaccard similarity."""
    words = {n: tokenize_words(text) for n, text, _ in corpus}
    shingles = {
        n: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for n, tokens in words.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    clusters = brute_force.find_connected_components(
        (a, b)
        for a, b, n in overlaps
        if n / (len(shingles[a]) + len(shingles[b]) - n) >= 0.8
    )
    return {n: 1 / len(clusters.get(n, [n])) for n in shingles}


def make_examples_df(frame, corpus):
    return frame(corpus, "doc_id long, text string, toxic int").select(
        document_key(), "text", "toxic"
    )


def test_near_duplicates_share_weight_and_common_footer_does_not_create_duplicates(
    frame, corpus
):
    footer = "This site uses cookies, and by reading on you agree to that."
    with_footer = [(n, f"{text} {footer}", toxic) for n, text, toxic in corpus[60:200]]
    weights = dict(
        with_near_duplicate_weights(make_examples_df(frame, with_footer))
        .select("key.doc_id", "weight")
        .collect()
    )
    assert weights == compute_duplicate_weights(with_footer)
    assert Counter(weights.values()) == {1: 100, 1 / 40: 40}


def test_learns_every_qualifying_cue(frame, corpus):
    weights = compute_duplicate_weights(corpus)
    totals = {}
    for n, text, toxic in corpus:
        words = tokenize_words(text)
        stems = [
            f"{word[:length]}*"
            for word in words
            for length in range(3, 8)
            if len(word) >= length
        ]
        for cue, count in Counter(words + stems).items():
            tf = 1 + math.log2(count)
            totals[cue] = totals.get(cue, 0) + weights[n] * np.array(
                [1, tf, tf * toxic]
            )
    doc_freq, tf, toxic_tf = np.array(list(totals.values())).T
    toxic_rate = toxic_tf / tf
    base_rate = toxic_tf.sum() / tf.sum()
    wilson_bounds = (
        toxic_rate
        + 2 / doc_freq
        - 2 * np.sqrt(toxic_rate * (1 - toxic_rate) / doc_freq + 1 / doc_freq**2)
    ) / (1 + 4 / doc_freq)
    expected = [
        cue
        for cue, bound in zip(totals, wilson_bounds)
        if bound >= base_rate + (1 - base_rate) / 4
    ]
    assert sorted(
        row.cue for row in Lexicons(make_examples_df(frame, corpus)).learned.collect()
    ) == sorted(expected)


def test_evidence_is_identical_when_lexicons_exceed_broadcast_limit(
    fitted, frame, corpus, docs
):
    texts_df = docs.select(document_key(), text_or_empty().alias("text")).union(
        make_examples_df(frame, corpus[:90]).drop("toxic")
    )
    broadcast_df, joined_df = (
        fitted[0]
        .lexicons.evidence(texts_df, limit)
        .withColumn("cues", F.sort_array("cues"))
        for limit in (1 << 20, 0)
    )
    assert broadcast_df.dtypes == joined_df.dtypes
    assert bag(joined_df) == bag(broadcast_df)


def test_label_model_matches_expectation_maximisation_for_independent_functions(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    y_true = rng.random((5_000, 1)) < 0.25
    votes = rng.random((len(y_true), 4)) < np.where(
        y_true, [0.8, 0.6, 0.7, 0.5], [0.05, 0.1, 0.2, 0.02]
    )
    posterior = votes.mean(axis=1)
    for _ in range(500):
        class_probs = np.stack([1 - posterior, posterior])
        rates = class_probs @ votes / class_probs.sum(axis=1, keepdims=True)
        joint = class_probs.mean(axis=1) * np.where(
            votes[:, None], rates, 1 - rates
        ).prod(axis=2)
        posterior = joint[:, 1] / joint.sum(axis=1)
    pq.write_table(pa.table(list(votes.T), list("abcd")), tmp_path / "votes.parquet")
    votes_df = spark.read.parquet(str(tmp_path))
    model = fit_label_model(
        votes_df,
        [LabelingFunction(name, 1, F.col(name)) for name in "abcd"],
        F.lit(None).cast("int"),
    )
    assert [
        row[0] for row in votes_df.select(model.posterior()).collect()
    ] == pytest.approx(posterior, abs=0.005)


def test_classifier_converges_to_optimum_for_posterior_labels(frame, corpus):
    examples_df = make_examples_df(frame, corpus)
    known_labels = {n: toxic for n, _, toxic in corpus[::2]}
    model, scores_df = fit_and_score(
        examples_df.select("key.doc_id", "text"),
        frame(list(known_labels.items()), LABEL_SCHEMA),
    )
    evidence_df = model.lexicons.evidence(examples_df.drop("toxic")).withColumn(
        "posterior", model.label_model.posterior()
    )
    evidence_rows = sorted(evidence_df.collect())
    dense_features = np.array(
        [[*row.hits, row.n_words // 50, 4] for row in evidence_rows]
    )
    n_buckets = len(model.classifier.weights) - 1 - dense_features.shape[1]
    hashes = (
        np.array(
            [xxhash.xxh64_intdigest(cue.encode(), 42) for cue in row.cues], np.uint64
        )
        for row in evidence_rows
    )
    counts = np.hstack(
        [
            dense_features,
            [
                np.bincount(doc_hashes.view(np.int64) % n_buckets, minlength=n_buckets)
                for doc_hashes in hashes
            ],
        ]
    )
    counts = counts[:, counts.any(axis=0)]
    x = np.column_stack(
        [counts / np.linalg.norm(counts, axis=1, keepdims=True), np.ones(len(counts))]
    )
    y = np.array(
        [known_labels.get(row.key.doc_id, row.posterior) for row in evidence_rows]
    )
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], 0.01)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + np.diag(penalty),
            x.T @ (p - y) + penalty * weights,
        )
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        p, abs=0.001
    )
    assert model.classifier.passes < 20


def test_held_out_labels_do_not_leak_into_report(spark, corpus_dir, corpus):
    ids, texts, toxic = zip(*corpus)
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in ids]
    report, flipped_report = (
        sorted(
            toxicity_scores(
                spark,
                corpus_dir(documents={"doc_id": ids, "text": texts}, labels=labels),
            ).collect()
        )
        for labels in (
            {"doc_id": ids, "toxic": toxic},
            {"doc_id": ids, "toxic": np.bitwise_xor(toxic, held_out)},
        )
    )
    assert report == flipped_report
    assert [(row.doc_id, row.held_out) for row in report] == list(zip(ids, held_out))
    assert all(row.predicted == (row.score >= 0.5) for row in report)
    assert (
        np.mean([row.predicted == toxic[row.doc_id] for row in report if row.held_out])
        > 0.97
    )
