"""Expansion of abbreviations that contain punctuation or multiple words, such as ``s/p`` or ``HDR brachy``."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notetriage.functions.arrays import expand_struct_once
from notetriage.functions.text import WHITESPACE_CHARS
from notetriage.kernels.faults import apply_with_error_capture
from notetriage.kernels.phrases import PhraseDictionary
from notetriage.operators.dictionaries import (
    MAX_BROADCAST_WORDS,
    as_mapping,
    collect_if_small,
    compute_per_distinct_text,
    scan_in_chunks,
)
from notetriage.operators.lexicon import apply_rewrite_result
from notetriage.sources.scratch import ScratchTable

_RESULT_SCHEMA = "struct<text string, n_replaced int, n_compound int, fault string>"
_RESULT_COLUMNS = ("_text", "_count", "_compound", "_fault")


class PhraseExpander:
    """Expands phrases from an ``(abbreviation, expansion)`` table using leftmost-longest matching.

    Matching is case-insensitive, a match must not be adjacent to a letter, and a space in an entry matches any
    run of whitespace. Expansion is not recursive. ``overrides`` take precedence over the table; remaining
    duplicates resolve to the first expansion in code point order. Blank entries and entries with a null are ignored.

    A dictionary of up to ``max_broadcast`` entries is applied without a shuffle. A larger one is broadcast in
    chunks of that size, which are scanned in turn to collect the matching entries for each distinct text.
    """

    def __init__(
        self,
        abbreviations: DataFrame,
        overrides: Mapping[str, str] | None = None,
        max_broadcast: int = MAX_BROADCAST_WORDS,
    ):
        spark = abbreviations.sparkSession
        column_names = ["abbreviation", "expansion"]
        ranked_df = abbreviations.select(*column_names, F.lit(1).alias("rank"))
        if overrides:
            overrides_df = spark.createDataFrame(
                pa.table([list(overrides), list(overrides.values())], column_names)
            )
            ranked_df = ranked_df.union(overrides_df.withColumn("rank", F.lit(0)))
        normalized_key = F.trim(
            F.regexp_replace(F.lower("abbreviation"), f"[{WHITESPACE_CHARS}]+", " ")
        )
        valid_df = (
            ranked_df.dropna()
            .withColumn("abbreviation", normalized_key)
            .filter(F.col("abbreviation") != "")
        )
        preferred_expansion = F.make_valid_utf8(
            F.min(F.struct("rank", "expansion"))["expansion"]
        )
        self.table = valid_df.groupBy("abbreviation").agg(
            preferred_expansion.alias("expansion")
        )
        self._max_broadcast = max_broadcast
        entries = collect_if_small(self.table, max_broadcast)
        self._broadcast = (
            None
            if entries is None
            else spark.sparkContext.broadcast(as_mapping(entries))
        )

    def parts(self) -> dict:
        return {"abbreviations": self.table}

    def rewrite(
        self,
        notes: DataFrame,
        column: str = "text",
        count_as: str | None = None,
        fault_as: str | None = None,
    ) -> DataFrame:
        return apply_rewrite_result(
            notes,
            self._outcomes(notes, column, bool(fault_as)),
            column,
            count_as,
            fault_as,
        )

    def expand(self, notes: DataFrame) -> DataFrame:
        """Expand the abbreviations in ``text``. Null text stays null, with counts of 0.

        ``n_expanded`` counts all replacements, and ``n_compound`` those whose abbreviation contains a non-letter.
        """
        n_compound = F.zeroifnull("_compound").alias("n_compound")
        return apply_rewrite_result(
            notes,
            self._outcomes(notes, "text", False),
            "text",
            "n_expanded",
            None,
            n_compound,
        )

    def _outcomes(self, notes: DataFrame, column: str, tolerant: bool) -> DataFrame:
        if self._broadcast is None:
            return compute_per_distinct_text(
                notes, column, partial(self._in_parts, tolerant=tolerant)
            )
        return notes.select(
            "*",
            expand_struct_once(
                self._in_task(F.make_valid_utf8(column), tolerant)
            ).alias(*_RESULT_COLUMNS),
        )

    def _in_task(self, text: Column, tolerant: bool) -> Column:
        broadcast_entries = self._broadcast

        @F.arrow_udf(_RESULT_SCHEMA)
        def expand_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dictionary = PhraseDictionary(broadcast_entries.value)
            for texts in batches:
                yield apply_with_error_capture(dictionary.replace, texts, tolerant)

        return expand_udf(text)

    def _in_parts(self, distinct_texts: DataFrame, tolerant: bool) -> DataFrame:
        texts = ScratchTable(
            distinct_texts.withColumn("text", F.make_valid_utf8("text"))
        ).rows
        entries = ScratchTable(self.table, n=F.count("*"))

        def match_chunk(chunk: Broadcast) -> DataFrame:
            @F.arrow_udf("array<struct<abbreviation string, expansion string>>")
            def find_entries_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
                return map(PhraseDictionary(chunk.value).held_by, batches)

            return texts.select(
                "digest", F.explode(find_entries_udf("text")).alias("entry")
            )

        @F.arrow_udf(_RESULT_SCHEMA)
        def expand_udf(batch: pa.Array, matched_entries: pa.Array) -> pa.Array:
            abbreviations, expansions = (
                column.to_pylist() for column in matched_entries.flatten().flatten()
            )
            return apply_with_error_capture(
                PhraseDictionary(dict(zip(abbreviations, expansions))).replace,
                batch,
                tolerant,
            )

        matches_df = scan_in_chunks(
            entries.rows,
            math.ceil(entries.totals["n"] / self._max_broadcast),
            as_mapping,
            match_chunk,
        )
        joined_df = texts.join(
            matches_df.groupBy("digest").agg(F.collect_list("entry").alias("entries")),
            "digest",
        )
        return joined_df.select(
            "digest",
            expand_struct_once(expand_udf("text", "entries")).alias(*_RESULT_COLUMNS),
        )
