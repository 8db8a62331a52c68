"""Dictionary-driven rewriting of words: spelling correction and abbreviation expansion."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notetriage.functions.arrays import expand_struct_once
from notetriage.functions.text import deletion_variants
from notetriage.kernels.faults import apply_with_error_capture
from notetriage.kernels.words import (
    WordReplacer,
    count_words,
    distinct_words,
    exact_matcher,
    one_edit_corrector,
    replace_words,
)
from notetriage.operators.dictionaries import (
    MAX_BROADCAST_WORDS,
    as_mapping,
    collect_if_small,
    compute_per_distinct_text,
)
from notetriage.sources.scratch import ScratchTable

# Shorter words are one edit away from too many others to be corrected.
MIN_CORRECTED_LENGTH = 4

_RESULT_SCHEMA = "struct<text string, n_replaced int, fault string>"
_RESULT_COLUMNS = ("_text", "_count", "_fault")


class Rewriter(Protocol):
    """A cleaning step that replaces some words and leaves all other characters untouched."""

    def rewrite(
        self,
        notes: DataFrame,
        column: str = "text",
        count_as: str | None = None,
        fault_as: str | None = None,
    ) -> DataFrame:
        """Rewrite ``column`` in every row, optionally adding the number of replaced words.

        With ``fault_as``, a text on which the step fails stays as it is, and that column names the error.
        """

    def parts(self) -> dict:
        """The arguments that build this step again, as tables or plain values. A model is saved with them."""


def apply_rewrite_result(
    notes: DataFrame,
    changed: DataFrame,
    column: str,
    count_as: str | None,
    fault_as: str | None,
    *others: Column,
) -> DataFrame:
    """A rewriter's result, from notes that have ``_text``, ``_count`` and ``_fault``, or nulls if unchanged."""
    optional = ((count_as, F.zeroifnull("_count")), (fault_as, F.col("_fault")))
    wanted = (value.alias(name) for name, value in optional if name)
    text = F.coalesce("_text", F.make_valid_utf8(column))
    return changed.withColumn(column, text).select(*notes.columns, *wanted, *others)


class _WordReplacer(ABC):
    """Replaces words, matched in lower case, as a dictionary table of two columns decides."""

    def __init__(
        self,
        table: DataFrame,
        max_broadcast: int,
        prepare: Callable[[Mapping], WordReplacer],
    ):
        self.table = table
        self._prepare = prepare
        entries = collect_if_small(table, max_broadcast)
        context = table.sparkSession.sparkContext
        self._broadcast = (
            None if entries is None else context.broadcast(as_mapping(entries))
        )

    @abstractmethod
    def _replacements(self, found: DataFrame) -> DataFrame:
        """A table ``(word, replacement)`` that covers those of the ``found`` words that change."""

    def rewrite(
        self,
        notes: DataFrame,
        column: str = "text",
        count_as: str | None = None,
        fault_as: str | None = None,
    ) -> DataFrame:
        """Null stays null, with a count of 0. Bytes that are not UTF-8 become replacement characters."""
        text, tolerant = F.col(column), bool(fault_as)
        if self._broadcast is None:
            changed = compute_per_distinct_text(
                notes, column, partial(self._by_join, tolerant=tolerant)
            )
        elif count_as or fault_as:
            changed = notes.select(
                "*",
                expand_struct_once(self._in_task(text, True, tolerant)).alias(
                    *_RESULT_COLUMNS
                ),
            )
        else:
            return notes.withColumn(column, self._in_task(text, False, tolerant))
        return apply_rewrite_result(notes, changed, column, count_as, fault_as)

    def _in_task(self, text: Column, in_full: bool, tolerant: bool) -> Column:
        """Where only the text is wanted, successive rewriters are chained inside one Python worker."""
        entries, prepare = self._broadcast, self._prepare

        @F.arrow_udf(_RESULT_SCHEMA if in_full else "string")
        def rewritten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            step = partial(replace_words, substitute=prepare(entries.value))
            for texts in batches:
                yield (
                    apply_with_error_capture(step, texts, tolerant)
                    if in_full
                    else step(texts).field("text")
                )

        return rewritten(text)

    def _by_join(self, texts: DataFrame, tolerant: bool) -> DataFrame:
        """Each text fetches the entries that it needs, and is then rewritten just as with a broadcast."""

        @F.arrow_udf("array<string>")
        def words_of(batch: pa.Array) -> pa.Array:
            return distinct_words(batch)

        @F.arrow_udf(_RESULT_SCHEMA)
        def rewritten(batch: pa.Array, changes: pa.Array) -> pa.Array:
            words, replacements = (
                column.to_pylist() for column in changes.flatten().flatten()
            )
            substitute = exact_matcher(dict(zip(words, replacements)))
            return apply_with_error_capture(
                partial(replace_words, substitute=substitute), batch, tolerant
            )

        found = texts.select("digest", F.explode(words_of("text")).alias("word"))
        changes = (
            found.join(self._replacements(found.select("word")), "word")
            .groupBy("digest")
            .agg(F.collect_set(F.struct("word", "replacement")).alias("changes"))
        )
        result = expand_struct_once(rewritten("text", "changes")).alias(
            *_RESULT_COLUMNS
        )
        return texts.join(changes, "digest").select("digest", result)


class AbbreviationExpander(_WordReplacer):
    """Writes out the abbreviations of a table ``(abbreviation, expansion)``, in a single pass."""

    def __init__(
        self, abbreviations: DataFrame, max_broadcast: int = MAX_BROADCAST_WORDS
    ):
        super().__init__(
            abbreviations.select("abbreviation", "expansion"),
            max_broadcast,
            exact_matcher,
        )

    def parts(self) -> dict:
        return {"abbreviations": self.table}

    def _replacements(self, found: DataFrame) -> DataFrame:
        return self.table.toDF("word", "replacement")


class SpellCorrector(_WordReplacer):
    """Corrects unknown words against a lexicon ``(word, frequency)``.

    The correction is the nearest lexicon word within ``max_distance`` edits. Ties go to the more
    frequent word, then to the first in code point order. Distances above 1 always use the join.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        max_distance: int = 1,
        max_broadcast: int = MAX_BROADCAST_WORDS,
    ):
        self.max_distance = max_distance
        super().__init__(
            lexicon.select("word", "frequency"),
            max_broadcast if max_distance == 1 else 0,
            partial(one_edit_corrector, min_length=MIN_CORRECTED_LENGTH),
        )

    def parts(self) -> dict:
        return {"lexicon": self.table, "max_distance": self.max_distance}

    def _replacements(self, found: DataFrame) -> DataFrame:
        unknown = filter_unknown_words(found.distinct(), self.table)
        corrected = with_corrections(unknown, self.table, self.max_distance)
        return ScratchTable(
            corrected.dropna(subset="correction").toDF("word", "replacement")
        ).rows


def word_counts(notes: DataFrame) -> DataFrame:
    """How often each lower-cased word occurs in the notes' ``text``."""
    per_batch = notes.select("text").mapInArrow(
        lambda batches: (count_words(batch["text"]) for batch in batches),
        "word string, n_occurrences long",
    )
    return per_batch.groupBy("word").agg(F.sum("n_occurrences").alias("n_occurrences"))


def filter_unknown_words(found: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The rows whose ``word`` is long enough to correct and missing from the lexicon."""
    long_enough = found.filter(F.length("word") >= MIN_CORRECTED_LENGTH)
    return long_enough.join(lexicon.select("word"), "word", "left_anti")


def with_corrections(
    unknown: DataFrame, lexicon: DataFrame, max_distance: int = 1
) -> DataFrame:
    """Add the best ``correction`` to a table of distinct words; null where there is none.

    Words only meet the lexicon entries with which they share a deletion variant.
    """
    entries = lexicon.select(
        F.col("word").alias("_candidate"),
        F.col("frequency").alias("_frequency"),
        F.explode(deletion_variants(F.col("word"), max_distance)).alias("_variant"),
    )
    # A run of letters longer than any entry has no correction, and very many variants.
    longest = lexicon.select(F.max(F.length("word"))).scalar()
    variants = F.when(
        F.length("word") <= longest + max_distance,
        deletion_variants(F.col("word"), max_distance),
    )
    distance = F.levenshtein("word", "_candidate", max_distance)
    preference = F.struct(distance, -F.col("_frequency"), "_candidate")
    best = F.min(F.when(distance >= 0, preference))["_candidate"]
    return (
        unknown.withColumn("_variants", variants)
        .select(*unknown.columns, F.explode_outer("_variants").alias("_variant"))
        .join(entries, "_variant", "left")
        .groupBy(*unknown.columns)
        .agg(best.alias("correction"))
    )
