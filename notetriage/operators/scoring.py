"""Scoring with a trained model. Each note's score depends only on its own text."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notetriage.functions.arrays import expand_struct_once
from notetriage.functions.tokens import from_terms
from notetriage.functions.weights import round_for_ranking, binarize_score
from notetriage.operators.blocks import map_with_term_table
from notetriage.operators.boundaries import BoundaryModel
from notetriage.operators.cleaning import Cleaner
from notetriage.operators.dictionaries import (
    MAX_BROADCAST_TERMS,
    collect_if_small,
    compute_per_distinct_text,
)
from notetriage.operators.lexicon import Rewriter
from notetriage.operators.terminology import Terminology
from notetriage.settings import TextSettings

_TOTALS_SCHEMA = "struct<pull double, n_terms long, n_known long>"
_WEIGHTS_SCHEMA = "array<struct<term string, weight double, contribution double>>"


@dataclass(frozen=True)
class Model:
    """A linear classifier over TF-IDF weights. ``terms`` has columns ``(term, idf, coefficient)``."""

    terms: DataFrame
    intercept: float
    settings: TextSettings
    rewriters: tuple[Rewriter, ...] = ()
    boundaries: BoundaryModel | None = None
    terminology: Terminology | None = None

    @property
    def cleaner(self) -> Cleaner:
        """The cleaner that was applied to the training text."""
        return Cleaner(
            self.settings.keywords, self.rewriters, self.boundaries, self.terminology
        )


class Scorer:
    """Computes TF-IDF weights and scores for cleaned text using one model.

    A term's weight is its count times its stored IDF. Out-of-vocabulary terms are ignored, and the
    remaining weights are L2-normalized. A model of up to ``max_broadcast`` terms is broadcast and applied
    in the scan stage; a larger one is joined to the terms of each block of notes, with the same arithmetic.
    """

    def __init__(self, model: Model, max_broadcast: int = MAX_BROADCAST_TERMS):
        self.model = model
        can_broadcast = (
            model.terms.select().coalesce(1).limit(max_broadcast + 1).count()
            <= max_broadcast
        )
        terms = (
            collect_if_small(
                model.terms.select("term", "idf", "coefficient"), max_broadcast
            )
            if can_broadcast
            else None
        )
        self.has_terms = terms is None or terms.num_rows > 0
        self._from_terms = partial(
            from_terms, n_known=0 if terms is None else terms.num_rows
        )
        sc = model.terms.sparkSession.sparkContext
        self._broadcast = None if terms is None else sc.broadcast(terms.sort_by("term"))

    def score(
        self, notes: DataFrame, column: str = "parsed_text", prefix: str = ""
    ) -> DataFrame:
        """Add ``margin`` and ``predicted_label``, prepending ``prefix`` to both column names."""
        output_cols = (
            F.col(f"_{name}").alias(prefix + name)
            for name in ("margin", "predicted_label")
        )
        return self._with_totals(notes, column).select(*notes.columns, *output_cols)

    def score_with_coverage(
        self, notes: DataFrame, column: str = "parsed_text"
    ) -> DataFrame:
        """Add ``predicted_label`` and the counts of total and in-vocabulary term occurrences."""
        output_cols = (
            F.col(f"_{name}").alias(name)
            for name in ("predicted_label", "n_terms", "n_known")
        )
        return self._with_totals(notes, column).select(*notes.columns, *output_cols)

    def weights(self, notes: DataFrame, column: str = "parsed_text") -> DataFrame:
        """Return one row per note and in-vocabulary ``term``, with its ``weight`` and ``contribution``."""
        source_df, entries = self._entries(notes, column)
        return source_df.select(*notes.columns, F.inline(entries))

    def explain(self, notes: DataFrame, key: str, n_terms: int = 3) -> DataFrame:
        """Return each note's ``key`` with its top terms and their ``rank`` by absolute contribution to the margin."""

        def build_sort_key(entry: Column) -> Column:
            term = entry["term"].alias("term")
            contribution = entry["contribution"]
            return F.struct(
                -round_for_ranking(F.abs(contribution)),
                term,
                contribution.alias("contribution"),
            )

        source_df, entries = self._entries(notes, "parsed_text")
        top_terms = F.slice(
            F.sort_array(F.transform(entries, build_sort_key)), 1, n_terms
        )
        ranked_df = source_df.select(key, F.posexplode(top_terms).alias("at", "entry"))
        return ranked_df.select(
            key, (F.col("at") + 1).alias("rank"), "entry.term", "entry.contribution"
        )

    def _entries(self, notes: DataFrame, column: str) -> tuple[DataFrame, Column]:
        terms = self._broadcast
        settings = self.model.settings
        if terms is None:
            return compute_per_distinct_text(
                notes, column, self._weights_by_join
            ), F.col("_entries")
        return notes, self._from_terms(
            F.col(column),
            settings,
            lambda note_terms: note_terms.weights(terms.value),
            _WEIGHTS_SCHEMA,
        )

    def _with_totals(self, notes: DataFrame, column: str) -> DataFrame:
        terms = self._broadcast
        settings = self.model.settings
        column_names = ["_pull", "_n_terms", "_n_known"]
        if terms is None:
            totals_df = compute_per_distinct_text(
                notes, column, self._totals_by_join
            ).fillna(0, column_names)
        else:
            totals = self._from_terms(
                F.col(column),
                settings,
                lambda note_terms: note_terms.totals(terms.value),
                _TOTALS_SCHEMA,
            )
            totals_df = notes.select(
                "*", expand_struct_once(totals).alias(*column_names)
            )
        margin = F.col("_pull") + self.model.intercept
        return totals_df.withColumns(
            {"_margin": margin, "_predicted_label": binarize_score(margin)}
        )

    def _by_join(
        self, texts: DataFrame, block_fn: Callable, added_schema: str
    ) -> DataFrame:
        terms = self.model.terms.select("term", "idf", "coefficient")
        return map_with_term_table(
            texts.toDF("digest", "parsed_text"),
            terms,
            self.model.settings,
            block_fn,
            added_schema,
        )

    def _totals_by_join(self, texts: DataFrame) -> DataFrame:
        added_schema = "_pull double, _n_terms long, _n_known long"
        return self._by_join(
            texts,
            lambda note_terms, terms: note_terms.totals(terms).flatten(),
            added_schema,
        )

    def _weights_by_join(self, texts: DataFrame) -> DataFrame:
        return self._by_join(
            texts,
            lambda note_terms, terms: [note_terms.weights(terms)],
            f"_entries {_WEIGHTS_SCHEMA}",
        )


@dataclass(frozen=True)
class Classifier:
    """Combines a cleaner and a scorer to classify raw notes."""

    cleaner: Cleaner
    scorer: Scorer

    @classmethod
    def as_trained(cls, scorer: Scorer) -> Classifier:
        """Create a classifier that uses the cleaner the model was trained with."""
        return cls(scorer.model.cleaner, scorer)

    def classify(self, notes: DataFrame, output_col: str = "text") -> DataFrame:
        """Clean ``text`` into ``output_col`` and add ``margin`` and ``predicted_label``."""
        return self.scorer.score(self.cleaner.clean(notes, output_col), output_col)


def score_with_models(notes: DataFrame, scorers: Mapping[str, Scorer]) -> DataFrame:
    """Return one row per raw note and model, with ``model_name``, ``margin`` and ``predicted_label``.

    The notes are scanned once, and models with the same cleaner share the cleaned text.
    """
    scored_df, results = notes, []
    column_by_cleaner: dict[Cleaner, str] = {}
    for index, (name, scorer) in enumerate(scorers.items()):
        cleaner = scorer.model.cleaner
        if cleaner not in column_by_cleaner:
            column_by_cleaner[cleaner] = f"_{index}_text"
            scored_df = cleaner.clean(scored_df, column_by_cleaner[cleaner])
        scored_df = scorer.score(scored_df, column_by_cleaner[cleaner], f"_{index}_")
        results.append(
            F.struct(F.lit(name), f"_{index}_margin", f"_{index}_predicted_label")
        )
    result_type = "struct<model_name string, margin double, predicted_label int>"
    results_array = F.array(*(result.cast(result_type) for result in results)).cast(
        f"array<{result_type}>"
    )
    return scored_df.select(*notes.columns, F.inline(results_array))
