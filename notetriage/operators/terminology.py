"""Keyword matching against a table of any size, such as a full clinical terminology.

A regular expression tries each keyword in turn, whereas an automaton matches all of them in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from notetriage.functions.arrays import with_pushdown_barrier
from notetriage.functions.text import sentences
from notetriage.kernels import sieve
from notetriage.kernels.keywords import (
    KEYWORD_HITS_TYPE,
    build_index,
    find_keywords,
    flag_sentences,
)
from notetriage.sources.scratch import ScratchTable

# Maximum total keyword length for one automaton, which uses 100 to 300 MB per Python worker.
MAX_AUTOMATON_CHARACTERS = 4_000_000
# Maximum prefilter size. It uses 128 MB per Python worker and supports about 20 million keywords.
_MAX_SIEVE_BITS = 1 << 30


class Terminology:
    """Matches keywords from the first column of a table. Null, empty and duplicate keywords are ignored.

    Keywords match as literal, case-insensitive substrings, including inside words. Nested and
    overlapping occurrences are all counted.

    Keywords that fit in one automaton are broadcast and matched in the scan stage. For larger sets, a prefilter
    of a few bytes per keyword selects candidate substrings, and only those are joined to the keyword table.
    """

    def __init__(
        self, keywords: DataFrame, max_characters: int = MAX_AUTOMATON_CHARACTERS
    ):
        normalized_df = keywords.select(_fold_case(keywords[0]).alias("keyword")).where(
            F.col("keyword") != ""
        )
        self._keywords = ScratchTable(normalized_df.distinct())
        self._max_characters = max_characters
        total_lengths = (
            F.zeroifnull(F.sum(length_fn("keyword")))
            for length_fn in (F.octet_length, F.length)
        )
        n_keywords, n_bytes, n_characters = self._keywords.rows.agg(
            F.count("*"), *total_lengths
        ).first()
        self._fits_automaton = n_characters <= max_characters
        self._n_bits = sieve.required_filter_bits(n_keywords, n_bytes)

    def parts(self) -> dict:
        return {"keywords": self._keywords.rows, "max_characters": self._max_characters}

    def mentioned_in(self, notes: DataFrame) -> DataFrame:
        """Return the notes whose ``text`` contains a keyword."""
        return self._with_hits(
            notes, lambda text: F.array().cast("array<string>")
        ).select(*notes.columns)

    def search(self, notes: DataFrame) -> DataFrame:
        """Return the matching notes with ``n_keywords``, ``n_occurrences``, ``longest_keyword`` and ``key_text``.

        Ties for the longest keyword are broken by code point order. ``key_text`` concatenates the sentences
        that contain a complete match, so it is empty if every match crosses a sentence boundary.
        """
        key_sentences = F.transform(
            "_hits.places", lambda position: F.col("_sentences")[position]
        )
        return self._with_hits(notes, sentences).select(
            *notes.columns,
            "_hits.n_keywords",
            "_hits.n_occurrences",
            F.col("_hits.longest").alias("longest_keyword"),
            F.array_join(key_sentences, " ").alias("key_text"),
        )

    def with_flags(
        self, notes: DataFrame, segments_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, a boolean array marking which elements of ``segments_col`` contain a keyword."""
        normalized_segments = F.transform(segments_col, _fold_case)
        if self._fits_automaton:
            return notes.withColumn(
                output_col, _flags(self._whole_index, normalized_segments)
            )
        notes_with_ids = _assign_row_ids(notes)
        matches_df = (
            self._joined(notes_with_ids, normalized_segments)
            .groupBy("_number")
            .agg(_merge_positions(F.col("places")).alias("_places"))
        )
        flags = F.transform(
            segments_col,
            lambda _, position: F.array_contains(F.nvl("_places", F.array()), position),
        )
        return (
            notes_with_ids.join(matches_df, "_number", "left")
            .withColumn(output_col, flags)
            .drop("_number", "_places")
        )

    @cached_property
    def _whole_index(self) -> Broadcast:
        keywords = self._keywords.rows
        return keywords.sparkSession.sparkContext.broadcast(
            build_index(keywords.toArrow())
        )

    def _with_hits(
        self, notes: DataFrame, split_fn: Callable[[Column], Column]
    ) -> DataFrame:
        segments = with_pushdown_barrier(split_fn(F.col("text")))
        has_hits = F.col("_hits").isNotNull()
        if not self._fits_automaton:
            return self._hits_by_join(_assign_row_ids(notes), split_fn).withColumn(
                "_sentences", segments
            )
        return (
            notes.withColumn("_sentences", segments)
            .withColumn("_hits", _hits(self._whole_index))
            .where(has_hits)
        )

    def _hits_by_join(
        self, notes_with_ids: DataFrame, split_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Find keyword hits with a join. Segment 0 is the full text, followed by its sentences."""
        segments = F.transform(
            F.array_prepend(split_fn(F.col("text")), F.col("text")), _fold_case
        )
        sentence_positions = F.array_remove("places", 0)
        n_occurrences = F.size("places") - F.size(sentence_positions)
        hits = F.struct(
            F.count_if(n_occurrences > 0).alias("n_keywords"),
            F.sum(n_occurrences).alias("n_occurrences"),
            F.min(F.when(n_occurrences > 0, F.struct(-F.length("keyword"), "keyword")))[
                "keyword"
            ].alias("longest"),
            F.transform(
                _merge_positions(sentence_positions), lambda position: position - 1
            ).alias("places"),
        )
        hits_df = (
            self._joined(notes_with_ids, segments)
            .groupBy("_number")
            .agg(hits.alias("_hits"))
        )
        return notes_with_ids.join(
            hits_df.where(F.col("_hits.n_keywords") > 0), "_number"
        ).drop("_number")

    def _joined(
        self, notes_with_ids: DataFrame, normalized_segments: Column
    ) -> DataFrame:
        """Return ``(_number, keyword, places)``, where ``places`` holds the segment index of each occurrence.

        Keyword sets that exceed the maximum prefilter size are hash-partitioned, with one text scan per partition.
        """
        n_partitions = math.ceil(self._n_bits / _MAX_SIEVE_BITS)
        n_bits = (
            math.ceil(self._n_bits / n_partitions / sieve.FILTER_SEGMENT_BITS)
            * sieve.FILTER_SEGMENT_BITS
        )
        partitions = (
            self._keywords.rows.where(F.pmod(F.xxhash64("keyword"), n_partitions) == i)
            for i in range(n_partitions)
        )
        segments_df = notes_with_ids.select(
            "_number", normalized_segments.alias("pieces")
        )
        return reduce(
            DataFrame.union,
            (
                _prefilter_and_join(segments_df, keywords, n_bits)
                for keywords in partitions
            ),
        )


def _assign_row_ids(notes: DataFrame) -> DataFrame:
    """Add row IDs, materialized so that they stay stable across reads and task retries."""
    return ScratchTable(
        notes.withColumn("_number", F.monotonically_increasing_id())
    ).rows


def _prefilter_and_join(
    segments_df: DataFrame, keywords: DataFrame, n_bits: int
) -> DataFrame:
    bit_positions_df = keywords.mapInArrow(
        partial(sieve.marks, n_bits=n_bits), "stretch long, places array<int>"
    )
    bitmaps_df = bit_positions_df.groupBy("stretch").applyInArrow(
        sieve.stretch_of, "stretch long, bits binary"
    )
    broadcast_filter = keywords.sparkSession.sparkContext.broadcast(
        sieve.assemble_filter(bitmaps_df.collect(), n_bits)
    )
    candidates_df = segments_df.mapInArrow(
        lambda batches: sieve.find_candidates(batches, broadcast_filter.value),
        "number long, candidate binary, places array<int>",
    )
    matches_df = candidates_df.join(
        keywords.withColumn("candidate", F.col("keyword").cast("binary")), "candidate"
    )
    return matches_df.select(F.col("number").alias("_number"), "keyword", "places")


def _merge_positions(positions: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(positions))))


def _flags(index: Broadcast, normalized_segments: Column) -> Column:
    @F.arrow_udf("array<boolean>")
    def flag_sentences_udf(segments: pa.Array) -> pa.Array:
        return flag_sentences(index.value, segments)

    return with_pushdown_barrier(flag_sentences_udf(normalized_segments))


def _hits(index: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(KEYWORD_HITS_TYPE))
    def find_keywords_udf(texts: pa.Array, segments: pa.Array) -> pa.Array:
        return find_keywords(index.value, texts, segments)

    return with_pushdown_barrier(
        find_keywords_udf(
            _fold_case(F.col("text")), F.transform("_sentences", _fold_case)
        )
    )


def _fold_case(text: Column) -> Column:
    return F.lower(F.make_valid_utf8(text))
