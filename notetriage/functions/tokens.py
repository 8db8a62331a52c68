"""Tokenization of cleaned text and extraction of the n-gram terms used as model features."""

from __future__ import annotations

from collections.abc import Callable, Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from notetriage.functions.text import WHITESPACE_CHARS
from notetriage.kernels.ngrams import NgramOccurrences
from notetriage.kernels.portions import apply_in_chunks
from notetriage.settings import TextSettings

# Penn Treebank conventions: suffixes that become separate tokens, and words that split into two tokens.
CLITICS = ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve", "'")
FUSED_WORDS = (
    ("can", "not"),
    ("gim", "me"),
    ("gon", "na"),
    ("got", "ta"),
    ("lem", "me"),
    ("wan", "na"),
)

# Chunk size in tokens. Counting the n-grams that start at one token takes about 500 bytes of memory.
_TOKENS_AT_ONCE = 1 << 15

_SEPARATOR_PATTERN = "[<>]|--"
_STEM_END_LOOKAHEAD = (
    rf"(?=(?:{'|'.join(CLITICS)})?(?:[{WHITESPACE_CHARS}]|{_SEPARATOR_PATTERN}|\z))"
)
_PLAIN_WORD_PATTERN = "[a-z]++(?= )"
_TOKEN_PATTERN = "|".join(
    [
        _SEPARATOR_PATTERN,
        *(f"{first}(?={second}{_STEM_END_LOOKAHEAD})" for first, second in FUSED_WORDS),
        _PLAIN_WORD_PATTERN,
        f"[^{WHITESPACE_CHARS}]+?{_STEM_END_LOOKAHEAD}",
    ]
)


def word_tokens(cleaned: Column) -> Column:
    """Tokenize cleaned text on whitespace, angle brackets and double hyphens, splitting off clitics.

    ``didn't take <num>mg`` yields ``did``, ``n't``, ``take``, ``<``, ``num``, ``>`` and ``mg``.
    """
    return F.regexp_extract_all(cleaned, F.lit(_TOKEN_PATTERN), 0)


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def count_terms(cleaned: Column, settings: TextSettings) -> Column:
    """Count each distinct term in cleaned text, returning an array of ``struct<term, n_tokens, term_count>``.

    A term is a space-joined n-gram, built after stop word removal. Null text yields no terms.
    """
    result_type = "array<struct<term string, n_tokens int, term_count long>>"
    return from_terms(cleaned, settings, NgramOccurrences.per_note, result_type)


def from_terms(
    cleaned: Column,
    settings: TextSettings,
    summarize: Callable[[NgramOccurrences], pa.Array],
    result_type: str | DataType,
    n_known: int = 0,
) -> Column:
    """Compute a column by applying ``summarize`` to the n-grams of cleaned text, in bounded chunks of notes.

    If ``summarize`` scans a vocabulary of ``n_known`` terms on every call, chunks are sized to amortize that cost.
    """
    stop_words = settings.stop_words
    max_tokens = settings.max_tokens
    chunk_size = max(_TOKENS_AT_ONCE, n_known // 2)

    def summarize_chunk(tokens: pa.Array) -> pa.Array:
        return summarize(NgramOccurrences(tokens, stop_words, max_tokens))

    @F.arrow_udf(result_type)
    def terms_udf(tokens: pa.Array) -> pa.Array:
        return apply_in_chunks(
            summarize_chunk, tokens, tokens.value_lengths(), chunk_size
        )

    return terms_udf(word_tokens(cleaned))
