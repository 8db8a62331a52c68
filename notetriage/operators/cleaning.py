"""Clean raw notes into the short, normalised text used as model input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notetriage.functions.arrays import with_pushdown_barrier
from notetriage.functions.text import join_matching_sentences, normalize, sentences
from notetriage.operators.boundaries import BoundaryModel
from notetriage.operators.lexicon import Rewriter
from notetriage.operators.terminology import Terminology
from notetriage.settings import TRAINING_KEYWORDS, Keywords

STATUSES = ("cleaned", "failed", "missing")

# Valid UTF-8 byte sequences (RFC 3629), matched against text decoded as one character per byte.
_UTF8_CONTINUATION_BYTE = r"[\x80-\xbf]"
_UTF8_SEQUENCE_PATTERNS = (
    r"[\x00-\x7f]++",
    rf"[\xc2-\xdf]{_UTF8_CONTINUATION_BYTE}",
    rf"(?:\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef]{_UTF8_CONTINUATION_BYTE}|\xed[\x80-\x9f]){_UTF8_CONTINUATION_BYTE}",
    rf"(?:\xf0[\x90-\xbf]|[\xf1-\xf3]{_UTF8_CONTINUATION_BYTE}|\xf4[\x80-\x8f]){_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}",
)


@dataclass(frozen=True)
class Cleaner:
    """Extracts a note's key sentences, applies the rewriters, and normalises the result.

    Sentences are filtered first, so most of the text skips the dictionary lookups and a
    correction never causes a sentence to be selected.
    """

    keywords: Keywords
    rewriters: Sequence[Rewriter] = ()
    # If None, the rule-based sentence splitter is used.
    boundaries: BoundaryModel | None = None
    # Additional keywords from a table of any size. A sentence is kept if it matches either source.
    terminology: Terminology | None = None

    def clean(self, notes: DataFrame, output_col: str = "parsed_text") -> DataFrame:
        """Write the cleaned ``text`` to ``output_col``. All rows are preserved, and null text stays null."""
        notes = self._with_key_sentences(notes, output_col)
        for rewriter in self.rewriters:
            notes = rewriter.rewrite(notes, output_col)
        return notes.withColumn(output_col, normalize(F.col(output_col)))

    def clean_and_flag(
        self, notes: DataFrame, output_col: str = "parsed_text"
    ) -> DataFrame:
        """Like ``clean``, but also add ``parse_ok``, which is false where ``text`` is null."""
        return self.clean(
            notes.withColumn("parse_ok", F.col("text").isNotNull()), output_col
        )

    def clean_or_pass(self, notes: DataFrame) -> DataFrame:
        """Clean ``text``, which may hold arbitrary bytes, and add ``status``, ``reason`` and ``error_offset``.

        Failures are isolated per row and never leave partially cleaned text. A note that is invalid UTF-8
        or fails any step gets status 'failed' and keeps its original text. Invalid UTF-8 is decoded as
        ISO 8859-1, and ``error_offset`` is the number of valid bytes before the first error. Null text
        stays null and gets status 'missing'. All other notes are 'cleaned'.
        """
        raw = F.col("_raw")
        text = F.col("text")
        reason = F.col("reason")
        decoded = notes.withColumns(
            {
                "_raw": text.cast("binary"),
                "text": F.try_validate_utf8(text.cast("string")),
            }
        )
        is_invalid_utf8 = raw.isNotNull() & text.isNull()
        df = self._with_key_sentences(
            decoded.withColumn("reason", F.when(is_invalid_utf8, "not UTF-8")),
            "_cleaned",
        )
        for rewriter in self.rewriters:
            error_message = F.concat(
                F.col("_error"), F.lit(f" in {type(rewriter).__name__}")
            )
            df = rewriter.rewrite(df, "_cleaned", fault_as="_error")
            df = df.withColumn("reason", F.coalesce(reason, error_message)).drop(
                "_error"
            )

        latin1_text = F.decode(raw, "ISO-8859-1")
        valid_prefix = F.regexp_extract(
            latin1_text, rf"\A(?:{'|'.join(_UTF8_SEQUENCE_PATTERNS)})*+", 0
        )
        result_cols = {
            "text": F.when(reason.isNull(), normalize(F.col("_cleaned"))).otherwise(
                F.coalesce(text, latin1_text)
            ),
            "status": F.when(raw.isNull(), "missing")
            .when(reason.isNull(), "cleaned")
            .otherwise("failed"),
            "error_offset": F.when(is_invalid_utf8, F.length(valid_prefix)),
        }
        return df.withColumns(result_cols).drop("_raw", "_cleaned")

    def _with_key_sentences(self, notes: DataFrame, output_col: str) -> DataFrame:
        sentence_array = sentences(F.col("text"))
        if self.boundaries:
            notes = self.boundaries.with_sentences(notes, output_col)
            sentence_array = F.col(output_col)
        if self.terminology:
            notes = self.terminology.with_flags(
                notes.withColumn("_pieces", with_pushdown_barrier(sentence_array)),
                "_pieces",
                "_flags",
            )
            key_text = join_matching_sentences(
                F.col("_pieces"), self.keywords, F.col("_flags")
            )
            return notes.withColumn(output_col, key_text).drop("_pieces", "_flags")
        return notes.withColumn(
            output_col, join_matching_sentences(sentence_array, self.keywords)
        )


TRAINING_CLEANER = Cleaner(TRAINING_KEYWORDS)
