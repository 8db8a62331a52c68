"""Access to the warehouse directory, which stores each hospital table as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError, MissingInputError
from notetriage.operators.cleaning import Cleaner
from notetriage.operators.dictionaries import (
    MAX_BROADCAST_WORDS,
    as_mapping,
    collect_if_small,
)
from notetriage.operators.lexicon import AbbreviationExpander, SpellCorrector
from notetriage.operators.phrases import PhraseExpander
from notetriage.operators.scoring import Classifier, Model, Scorer
from notetriage.operators.terminology import Terminology
from notetriage.session import run_concurrently
from notetriage.settings import (
    SERVING_KEYWORDS,
    TextSettings,
    build_clinical_stop_words,
)
from notetriage.sources.schemas import (
    ABBREVIATIONS_SCHEMA,
    MODEL_TERMS_SCHEMA,
    SAVED_MODELS_SCHEMA,
    SPELLING_LEXICON_SCHEMA,
    STOP_WORDS_SCHEMA,
)

CURRENT_MODEL = "current"


class Warehouse:
    """Builds text cleaners and models from the warehouse's dictionary and model tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    @cached_property
    def text_settings(self) -> TextSettings:
        stop_words_df = self.spark.read.schema(STOP_WORDS_SCHEMA).parquet(
            self.path("stop_words")
        )
        stop_words = _collect_config_table(stop_words_df)["word"].to_pylist()
        return TextSettings(build_clinical_stop_words(stop_words))

    @cached_property
    def intercepts(self) -> dict[str, float]:
        """The intercept of every saved model, keyed by model name."""
        models_df = self.spark.read.schema(SAVED_MODELS_SCHEMA).parquet(
            self.path("saved_models")
        )
        return as_mapping(
            _collect_config_table(models_df.select("model_name", "intercept"))
        )

    def model_terms(self, model_name: str = CURRENT_MODEL) -> DataFrame:
        terms_df = self.spark.read.schema(MODEL_TERMS_SCHEMA).parquet(
            self.path("model_terms")
        )
        return terms_df.filter(F.col("model_name") == model_name).drop("model_name")

    def weights_of(self, model_name: str = CURRENT_MODEL) -> Model:
        """Load a saved model with a zero intercept, for jobs that need term weights but no predictions."""
        return Model(self.model_terms(model_name), 0.0, self.text_settings)

    def model(self, model_name: str = CURRENT_MODEL) -> Model:
        model, intercepts = run_concurrently(
            self.spark, [lambda: self.weights_of(model_name), lambda: self.intercepts]
        )
        if model_name not in intercepts:
            raise MissingInputError(
                f"{self.path('saved_models')} holds no model {model_name!r}"
            )
        return replace(model, intercept=intercepts[model_name])

    def scorer(self, model_name: str = CURRENT_MODEL) -> Scorer:
        """Build a scorer for a saved model. Raises ``MissingInputError`` if it or its vocabulary is missing."""
        scorer = Scorer(self.model(model_name))
        if not scorer.has_terms:
            raise MissingInputError(
                f"{self.path('model_terms')} holds no terms for {model_name!r}"
            )
        return scorer

    def speller(self) -> SpellCorrector:
        return SpellCorrector(
            self.spark.read.schema(SPELLING_LEXICON_SCHEMA).parquet(
                self.path("spelling_lexicon")
            )
        )

    def expander(self) -> AbbreviationExpander:
        return AbbreviationExpander(
            self.spark.read.schema(ABBREVIATIONS_SCHEMA).parquet(
                self.path("abbreviations")
            )
        )

    def serving_cleaner(
        self, terminology: Terminology | None = None, phrases: DataFrame | None = None
    ) -> Cleaner:
        """Build the serving-time cleaner: keyword sentence filter, spell correction, then abbreviation expansion.

        ``terminology`` retains additional sentences. ``phrases`` is the lookup table for a ``PhraseExpander``,
        which runs first so that the words of a phrase are not corrected or expanded individually.
        """
        step_factories = [
            *([] if phrases is None else [partial(PhraseExpander, phrases)]),
            self.speller,
            self.expander,
        ]
        return Cleaner(
            SERVING_KEYWORDS,
            run_concurrently(self.spark, step_factories),
            terminology=terminology,
        )

    def classifier(self, model_name: str = CURRENT_MODEL) -> Classifier:
        return Classifier(
            *run_concurrently(
                self.spark, [self.serving_cleaner, lambda: self.scorer(model_name)]
            )
        )


def _collect_config_table(df: DataFrame) -> pa.Table:
    arrow_table = collect_if_small(df, MAX_BROADCAST_WORDS)
    if arrow_table is None:
        raise ConfigurationError(
            f"A table of settings may hold {MAX_BROADCAST_WORDS} rows at most"
        )
    return arrow_table
