"""Jobs on labelled notes: train, evaluate and save a classifier, import labelled files and test a model on them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.functions.weights import binarize_score, probability
from notetriage.learning import regression
from notetriage.learning.chain import note_pipeline
from notetriage.learning.optimizer import FULL_GRID, MAX_DENSE_COEFFICIENTS, Setting
from notetriage.learning.vectors import HASH_BUCKETS, narrowed, vectorize
from notetriage.operators import evaluation
from notetriage.operators.cleaning import Cleaner
from notetriage.operators.dictionaries import disable_broadcast
from notetriage.operators.sampling import (
    N_FOLDS,
    TEST_FRACTION,
    with_folds,
    with_train_test_split,
    filter_valid_labels,
)
from notetriage.operators.scoring import Classifier, Model, Scorer
from notetriage.operators.versions import current_keyword_versions, verdicts
from notetriage.operators.vocabulary import prune
from notetriage.plans.reporting import profile_columns, log, report_table
from notetriage.session import run_concurrently, repartition_to_cores
from notetriage.settings import TextSettings
from notetriage.sources.examples import read_examples
from notetriage.sources.files import Folder
from notetriage.sources.models import load_model, save_model
from notetriage.sources.scratch import ScratchTable, scratch_scope

N_TOP_TERMS = 10


@dataclass(frozen=True)
class Metrics:
    accuracy: Row
    classification_report: list[Row]
    confusion_matrix: list[Row]


@dataclass(frozen=True)
class TrainingReport:
    """The result of ``train_and_evaluate``. Metrics are computed on the test split."""

    scores: dict[Setting, float]
    best: Setting
    predictions: DataFrame
    metrics: Metrics
    top_features: list[Row]


def clean_examples(examples: DataFrame, settings: TextSettings) -> DataFrame:
    """Clean labelled notes and return ``(example_id, label, parsed_text)``."""
    cleaned = Cleaner(settings.keywords).clean(repartition_to_cores(examples))
    return cleaned.select("example_id", "label", "parsed_text")


def train(
    examples: DataFrame, settings: TextSettings, params: Setting
) -> tuple[Model, DataFrame]:
    """Fit a model with ``params`` on all valid examples. Returns the model and a prediction for every row."""
    features = vectorize(clean_examples(examples, settings), settings)
    fitted = regression.fit(features.vectors, params)
    return fitted.as_model(features, settings), fitted.predictions


def refresh(
    previous_model: Model,
    examples: DataFrame,
    params: Setting,
    model_path: str,
    min_df: int = 1,
    max_terms: int | None = None,
) -> int:
    """Retrain a model on all labelled notes, old and new, and save it. Returns the number of optimizer passes.

    The model keeps its cleaning configuration. Its vocabulary, IDF and coefficients match those of training
    from scratch, so removed examples and outdated labels have no effect. The fit is warm-started from the
    previous coefficients, so smaller changes to the data need fewer passes.
    """
    with scratch_scope():
        documents = previous_model.cleaner.clean(repartition_to_cores(examples)).select(
            "example_id", "label", "parsed_text"
        )
        features = vectorize(
            documents, previous_model.settings, min_df=min_df, max_terms=max_terms
        )
        fitted = regression.fit(
            features.vectors,
            params,
            start=regression.start_from(previous_model, features),
        )
        model = fitted.as_model(features, previous_model.settings)
        save_model(
            replace(previous_model, terms=model.terms, intercept=model.intercept),
            model_path,
        )
    log.info(
        "Refreshed a model of %d terms in %d passes", features.n_terms, fitted.passes
    )
    return fitted.passes


def train_and_evaluate(
    spark: SparkSession,
    source: str,
    settings: TextSettings,
    model_path: str,
    grid: Sequence[Setting] = FULL_GRID,
    hide_test_text: bool = False,
    min_df: int = 1,
    max_terms: int | None = None,
    test_share: float = TEST_FRACTION,
    n_folds: int = N_FOLDS,
    n_top_terms: int = N_TOP_TERMS,
) -> TrainingReport:
    """Train from labelled CSV files or a table: split, run a grid search, refit, evaluate and save.

    By default the vocabulary and IDF are fitted on the text of all rows. With ``hide_test_text`` they are
    fitted on the training split only. Test labels never influence the model.
    """
    if not 0 < test_share < 1 or n_folds < 2:
        raise ConfigurationError(
            "Training needs a test share between 0 and 1, and at least two folds"
        )
    with scratch_scope() as scope:
        examples = read_examples(spark, source)
        splits, _ = run_concurrently(
            spark,
            [
                lambda: ScratchTable(_split(examples, test_share)).rows,
                lambda: report_examples(examples),
            ],
        )
        is_train = F.col("split") == "train"
        documents = clean_examples(examples, settings).join(
            splits.drop("label"), "example_id", "left"
        )
        vocabulary_filter = is_train if hide_test_text else None
        features, folds = run_concurrently(
            spark,
            [
                lambda: vectorize(
                    documents, settings, vocabulary_filter, min_df, max_terms
                ),
                lambda: with_folds(splits.filter(is_train).drop("split"), n_folds),
            ],
        )
        scores = regression.cross_validate(features.vectors, folds, grid)
        best_params = regression.best_setting(scores)
        log.info(
            "Best setting: %s, with cross-validation accuracy %.4f",
            best_params,
            scores[best_params],
        )

        fitted = regression.fit(features.vectors, best_params, is_train)
        predictions = scope.keep(
            ScratchTable(filter_valid_labels(fitted.predictions))
        ).rows
        model = fitted.as_model(features, settings)
        metrics, top_features, _ = run_concurrently(
            spark,
            [
                lambda: report_metrics("Test", predictions.filter(~is_train)),
                lambda: report_table(
                    "Most important terms",
                    evaluation.top_features(model.terms, n_top_terms),
                ),
                lambda: save_model(model, model_path),
            ],
        )
    log.info(
        "Saved a model of %d terms (min_df %d, max_terms %s)",
        features.n_terms,
        min_df,
        max_terms,
    )
    return TrainingReport(scores, best_params, predictions, metrics, top_features)


def train_chain(
    examples: DataFrame,
    cleaner: Cleaner,
    settings: TextSettings,
    params: Setting | None,
    model_path: str,
) -> None:
    """Fit the cleaning, TF-IDF and classifier stages on raw labelled notes and save them as a new ``PipelineModel``.

    If ``params`` is None, hyperparameters are selected by cross-validation over the full grid.
    """
    if Folder(examples.sparkSession, model_path).exists():
        raise ConfigurationError(f"{model_path} already exists")
    with scratch_scope():
        note_pipeline(cleaner, settings, params).fit(
            repartition_to_cores(examples).select("text", "label")
        ).save(model_path)


def apply_chain(pipeline_model: PipelineModel, notes: DataFrame) -> DataFrame:
    """Add ``parsed_text``, ``probability`` and ``predicted_label`` to any table of raw notes."""
    scored = pipeline_model.transform(notes.select(F.struct("*").alias("note"), "text"))
    predicted_label = F.col("prediction").cast("int").alias("predicted_label")
    return scored.select(
        "note.*",
        "parsed_text",
        probability(F.col("margin")).alias("probability"),
        predicted_label,
    )


def evaluate_param_grid(
    examples: DataFrame, settings: TextSettings, grid: Sequence[Setting] = FULL_GRID
) -> DataFrame:
    """Return the cross-validated accuracy of each hyperparameter set on all valid examples, flagging the best."""
    with scratch_scope():
        spark = examples.sparkSession
        features, folds = run_concurrently(
            spark,
            [
                lambda: vectorize(clean_examples(examples, settings), settings),
                lambda: _assign_folds(examples),
            ],
        )
        scores = regression.cross_validate(features.vectors, folds, grid)
        best_params = regression.best_setting(scores)
        rows = [
            {
                "c": float(p.c),
                "class_weight": p.class_weight,
                "mean_accuracy": score,
                "is_best": p == best_params,
            }
            for p, score in scores.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))


def evaluate_term_lengths(
    examples: DataFrame, settings: TextSettings, params: Setting
) -> DataFrame:
    """Return the vocabulary size and cross-validated accuracy for each maximum n-gram length."""
    lengths = range(1, settings.max_tokens + 1)
    term_filters = [
        partial(_filter_terms_by_length, max_tokens=length) for length in lengths[:-1]
    ]
    n_terms, accuracies = _compare_vocabularies(
        examples, settings, params, term_filters
    )
    columns = {
        "max_tokens": pa.array(lengths, pa.int32()),
        "n_terms": n_terms,
        "mean_accuracy": accuracies,
    }
    return examples.sparkSession.createDataFrame(pa.table(columns))


def evaluate_vocabulary_sizes(
    examples: DataFrame,
    settings: TextSettings,
    params: Setting,
    sizes: Sequence[int],
    min_ratio: float,
) -> DataFrame:
    """Return the cross-validated accuracy for each vocabulary size, and for the full vocabulary (null ``max_terms``).

    ``is_lightest_good`` flags the smallest model whose accuracy is at least ``min_ratio`` times the full model's.
    """
    limits = [*sorted(set(sizes)), None]
    term_filters = [partial(prune, max_terms=limit) for limit in limits[:-1]]
    n_terms, accuracies = _compare_vocabularies(
        examples, settings, params, term_filters
    )
    ratios = [
        accuracy / accuracies[-1] if accuracies[-1] else None for accuracy in accuracies
    ]
    selected_index = next(
        (
            i
            for i, ratio in enumerate(ratios)
            if ratio is not None and ratio >= min_ratio
        ),
        None,
    )
    columns = {
        "max_terms": pa.array(limits, pa.int32()),
        "n_terms": n_terms,
        "mean_accuracy": accuracies,
        "accuracy_kept": pa.array(ratios, pa.float64()),
        "is_lightest_good": [i == selected_index for i in range(len(limits))],
    }
    return examples.sparkSession.createDataFrame(pa.table(columns))


def _filter_terms_by_length(terms: DataFrame, max_tokens: int) -> DataFrame:
    return terms.filter(F.size(F.split("term", " ")) <= max_tokens)


def _compare_vocabularies(
    examples: DataFrame,
    settings: TextSettings,
    params: Setting,
    term_filters: Sequence[Callable[[DataFrame], DataFrame]],
) -> tuple[Sequence[int], Sequence[float]]:
    """Return the sizes and cross-validated accuracies of each filtered vocabulary, followed by the full one.

    All runs use the same folds. The notes are cleaned and their terms counted only once.
    """
    with scratch_scope():
        spark = examples.sparkSession
        all_features, folds = run_concurrently(
            spark,
            [
                lambda: vectorize(clean_examples(examples, settings), settings),
                lambda: ScratchTable(_assign_folds(examples)).rows,
            ],
        )

        def score_vocabulary(
            term_filter: Callable[[DataFrame], DataFrame] | None,
        ) -> tuple[int, float]:
            features = (
                narrowed(all_features, term_filter(all_features.terms))
                if term_filter
                else all_features
            )
            return (
                features.n_terms,
                regression.cross_validate(features.vectors, folds, [params], max_dense)[
                    params
                ],
            )

        # The cross-validations run concurrently, so they share the memory budget for dense arrays.
        max_dense = MAX_DENSE_COEFFICIENTS // (len(term_filters) + 1)
        return tuple(
            zip(
                *run_concurrently(
                    spark, (partial(score_vocabulary, f) for f in (*term_filters, None))
                )
            )
        )


def evaluate_holdout(
    examples: DataFrame, settings: TextSettings, params: Setting
) -> DataFrame:
    """Predict every valid example with a vocabulary, IDF and classifier fitted on the training split only."""
    is_train = F.col("split") == "train"
    features = vectorize(
        _split_documents(examples, settings), settings, learn_from=is_train
    )
    predictions = filter_valid_labels(
        regression.fit(features.vectors, params, is_train).predictions
    )
    report_metrics("Test", predictions.filter(~is_train))
    return predictions


def evaluate_hashed(
    examples: DataFrame,
    settings: TextSettings,
    params: Setting,
    n_buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Predict every valid example with a fixed-size feature-hashing model fitted on the training split."""
    features = vectorize(
        _split_documents(examples, settings), settings, n_buckets=n_buckets
    )
    fitted = regression.fit(features.vectors, params, F.col("split") == "train")
    return filter_valid_labels(fitted.predictions)


def retrain_from_reviews(
    notes: DataFrame,
    decisions: DataFrame,
    cleaner: Cleaner,
    settings: TextSettings,
    params: Setting,
    model_path: str,
    previous_model: Model | None = None,
) -> DataFrame:
    """Train on reviewer verdicts, save the model, and predict the current version of every keyword document.

    Pass the serving ``cleaner`` to avoid training/serving skew. Its full configuration is saved with
    the model. Warm-starting from ``previous_model`` only reduces the number of optimizer passes.
    """
    settings = replace(settings, keywords=cleaner.keywords)
    current_notes = current_keyword_versions(notes).join(
        disable_broadcast(verdicts(decisions)), "doc_id", "left"
    )
    documents = cleaner.clean(current_notes).select(
        F.col("doc_id").alias("example_id"),
        F.col("verdict").alias("label"),
        "parsed_text",
    )
    features = vectorize(documents, settings, learn_from=F.col("label").isNotNull())
    fitted = regression.fit(
        features.vectors,
        params,
        start=previous_model and regression.start_from(previous_model, features),
    )
    log.info(
        "Fitted %d terms to the verdicts in %d passes", features.n_terms, fitted.passes
    )
    model = replace(
        fitted.as_model(features, settings), rewriters=tuple(cleaner.rewriters)
    )
    save_model(
        replace(model, boundaries=cleaner.boundaries, terminology=cleaner.terminology),
        model_path,
    )
    return fitted.predictions.withColumnsRenamed(
        {"example_id": "doc_id", "label": "verdict"}
    )


def _split(examples: DataFrame, test_share: float = TEST_FRACTION) -> DataFrame:
    return with_train_test_split(
        filter_valid_labels(examples).select("example_id", "label"), test_share
    )


def _assign_folds(examples: DataFrame) -> DataFrame:
    return with_folds(filter_valid_labels(examples).select("example_id", "label"))


def _split_documents(examples: DataFrame, settings: TextSettings) -> DataFrame:
    """Return all cleaned notes with their train/test ``split``, which is null for rows without a valid label."""
    splits = _split(examples).drop("label")
    return clean_examples(examples, settings).join(
        disable_broadcast(splits), "example_id", "left"
    )


def import_examples(
    spark: SparkSession, source: str, valid_path: str, rejected_path: str
) -> DataFrame:
    """Import labelled files into two new folders, one for valid training records and one for rejected records.

    Returns the records from both, each with its ``raw_label`` and ``status``.
    """
    with scratch_scope():
        records = read_examples(spark, source)
        report_examples(records)
        records.filter(F.col("status") == "ok").write.parquet(valid_path)
        records.filter(F.col("status") != "ok").write.parquet(rejected_path)
        return spark.read.schema(records.schema).parquet(valid_path, rejected_path)


def assess(
    spark: SparkSession, model_path: str, source: str
) -> tuple[DataFrame, Metrics]:
    """Evaluate a saved model on labelled files, using only its saved cleaning and scoring configuration.

    Returns ``(example_id, label, probability, predicted_label)`` for the valid records, and the metrics.
    """
    classifier = Classifier.as_trained(Scorer(load_model(spark, model_path)))
    positive_prob = probability(F.col("margin"))
    output_columns = [
        positive_prob.alias("probability"),
        binarize_score(positive_prob, 0.5).alias("predicted_label"),
    ]
    with scratch_scope() as scope:
        records = read_examples(spark, source)
        scored = classifier.classify(
            repartition_to_cores(filter_valid_labels(records))
        ).select("example_id", "label", *output_columns)
        scored_table, _ = run_concurrently(
            spark, [lambda: ScratchTable(scored), lambda: report_examples(records)]
        )
        predictions = scope.keep(scored_table).rows
    return predictions, report_metrics("Trial", predictions)


def report_examples(records: DataFrame) -> None:
    """Log a column profile and status counts for labelled records. Raises if an id is null or duplicated."""
    invalid_id_count_df = records.agg(F.count("*") - F.count_distinct("example_id"))
    _, status_counts, (n_invalid_ids,) = run_concurrently(
        records.sparkSession,
        [
            lambda: report_table(
                "Columns of the labelled notes", profile_columns(records.drop("status"))
            ),
            lambda: report_table("Labels by status", records.groupBy("status").count()),
            invalid_id_count_df.first,
        ],
    )
    if n_invalid_labels := sum(n for status, n in status_counts if status != "ok"):
        log.warning(
            "Rows whose label is neither 0 nor 1, and which are no examples: %d",
            n_invalid_labels,
        )
    if n_invalid_ids:
        raise ConfigurationError(
            f"Records whose example_id is missing, repeated or no integer: {n_invalid_ids}"
        )


def report_metrics(title: str, predictions: DataFrame) -> Metrics:
    (accuracy,), classification_report, confusion_matrix = run_concurrently(
        predictions.sparkSession,
        [
            lambda: report_table(f"{title} accuracy", evaluation.accuracy(predictions)),
            lambda: report_table(
                f"{title} classification report",
                evaluation.classification_report(predictions),
            ),
            lambda: report_table(
                f"{title} confusion matrix", evaluation.confusion_matrix(predictions)
            ),
        ],
    )
    return Metrics(accuracy, classification_report, confusion_matrix)
