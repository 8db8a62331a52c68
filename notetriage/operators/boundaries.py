"""Unsupervised sentence boundary detection, trained on the notes themselves.

Following Kiss and Strunk (2006), an abbreviation is a word that is usually followed by a period, even
mid-sentence, and a sentence starter is a word that is capitalised mainly after a boundary. Each word
is classified from its own occurrences only, so a larger corpus does not dilute the evidence for it.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notetriage.functions.arrays import bind_once
from notetriage.functions.text import WHITESPACE_CHARS
from notetriage.operators.dictionaries import (
    collect_if_small,
    compute_per_distinct_text,
)
from notetriage.sources.scratch import ScratchTable, scratch_scope

_WORD_KINDS = ("leading", "closing", "starter")

_MIN_PERIOD_COUNT = 3
_MIN_PERIOD_RATE = 0.8
# Each additional letter multiplies the allowed share of sentence-final uses by this factor: a two-letter
# word must occur mid-sentence a quarter of the time, and a six-letter word three quarters of the time.
_ENDINGS_ALLOWED_PER_LETTER = 0.75
# Additive smoothing of a word's counts, so that a few occurrences are not enough evidence.
_UNCERTAINTY_FACTOR = 2
_MIN_STARTER_COUNT = 2
_MIN_STARTER_SHARE = 0.8
# A closing abbreviation never splits before a lowercase letter, so a minority of sentence-final uses is enough.
_MIN_CLOSING_SHARE = 0.25
# Maximum number of words inlined in the query plan. A larger model is first pruned to the words the notes need.
_MAX_INLINED_WORDS = 20_000

_CLOSING_PUNCTUATION = "[\"')\\]’”]"
_SENTENCE_TERMINATOR = f"[.!?]{_CLOSING_PUNCTUATION}*+"
_WHITESPACE_RUN = f"[{WHITESPACE_CHARS}]++"
_TOKEN = f"[^{WHITESPACE_CHARS}]++"
_OPENING_PUNCTUATION = rf"[^\p{{L}}\p{{N}}{WHITESPACE_CHARS}]*+"
# Captures each token, plus the next one if there is a candidate boundary between them.
_TOKEN_OR_PAIR = f"(?=({_TOKEN}(?:(?<=[.!?]|[.!?]{_CLOSING_PUNCTUATION}){_WHITESPACE_RUN}{_TOKEN})?)){_TOKEN}"
# Captures each token that ends in a period, together with the capitalised token that follows it.
_PERIOD_BEFORE_CAPITAL = rf"(?<![^{WHITESPACE_CHARS}])(?=({_TOKEN}(?<=\.){_WHITESPACE_RUN}(?={_OPENING_PUNCTUATION}\p{{Lu}}){_TOKEN}))"
# Matches the text up to the next candidate boundary, including its trailing whitespace.
_SEGMENT = f"(?=[^{WHITESPACE_CHARS}])(?:[^.!?]*+{_SENTENCE_TERMINATOR}(?![{WHITESPACE_CHARS}]))*+[^.!?]*+(?:{_SENTENCE_TERMINATOR}{_WHITESPACE_RUN})?"


class BoundaryModel:
    """Sentence boundary model backed by a ``(word, kind)`` table of lowercase words.

    An initial or a ``leading`` abbreviation, such as ``dr``, ends a sentence only before a
    ``starter``. A ``closing`` abbreviation, such as ``p.o``, ends it unless a lowercase letter follows.
    The latter rule also applies to an ellipsis and to a terminator inside quotes or brackets.
    """

    def __init__(self, words: DataFrame, max_inlined: int = _MAX_INLINED_WORDS):
        self.words, self._max_inlined = words, max_inlined
        self._fetched = collect_if_small(words, max_inlined)

    def parts(self) -> dict:
        return {"words": self.words}

    def with_sentences(self, notes: DataFrame, output_col: str) -> DataFrame:
        """Split ``text`` into an array of sentences, preserving punctuation and inner whitespace.

        A large model consists mostly of starters, which matter only after an initial or a leading
        abbreviation, so an extra scan prunes it to the starters found in that position. The texts are
        shuffled only if the pruned model is still too large to inline.
        """
        collected = self._fetched
        if collected is None:
            abbreviations = self.words.filter(F.col("kind") != "starter")
            candidates = _get_starter_candidates(
                notes, collect_if_small(abbreviations, self._max_inlined)
            )
            starters = self.words.filter(F.col("kind") == "starter").join(
                candidates, "word", "left_semi"
            )
            pruned_words = ScratchTable(abbreviations.unionByName(starters)).rows
            if (collected := collect_if_small(pruned_words, self._max_inlined)) is None:
                return _split_sentences_by_join(notes, pruned_words, output_col)
        return notes.withColumn(
            output_col, _sentences(F.col("text"), _build_inline_lookup(collected))
        )


def fit_boundary_model(notes: DataFrame) -> BoundaryModel:
    """Fit a boundary model in a single pass over the notes' ``text``."""
    with scratch_scope() as scope:
        counts = ScratchTable(_count_tokens(notes)).rows
        period_count = F.sum(F.when(F.col("has_stop"), F.col("n")))
        is_candidate = period_count >= F.greatest(
            _MIN_PERIOD_RATE * F.sum("n"), F.lit(_MIN_PERIOD_COUNT)
        )
        alphabetic = counts.filter(F.col("word").rlike(r"\A[\p{L}.]{2,}\z"))
        candidates = (
            alphabetic.groupBy("word")
            .agg(is_candidate.alias("suspect"))
            .filter(F.col("suspect"))
        )
        flagged_counts = ScratchTable(
            counts.join(candidates, "word", "left").fillna({"suspect": False})
        ).rows
        starters = _find_sentence_starters(flagged_counts).select(
            "word", F.lit("starter").alias("kind")
        )
        words = scope.keep(
            ScratchTable(
                _find_abbreviations(flagged_counts, starters).unionByName(starters)
            )
        )
    return BoundaryModel(words.rows)


def _build_inline_lookup(words: pa.Table) -> Callable[[Column, str], Column]:
    rows = words.to_pylist()
    return lambda word, kind: word.isin(
        [row["word"] for row in rows if row["kind"] == kind]
    )


def _get_starter_candidates(
    notes: DataFrame, abbreviations: pa.Table | None
) -> DataFrame:
    """Return each ``word`` that may be looked up as a starter. Without ``abbreviations``, consider every period."""
    pairs = notes.select(
        F.explode(F.regexp_extract_all("text", F.lit(_PERIOD_BEFORE_CAPITAL), 1)).alias(
            "pair"
        )
    )
    if abbreviations is not None:
        pairs = pairs.filter(
            _is_leading_abbreviation(
                _first_token(F.col("pair")), _build_inline_lookup(abbreviations)
            )
        )
    return pairs.select(_word(_last_token(F.col("pair"))).alias("word")).distinct()


def _split_sentences_by_join(
    notes: DataFrame, words: DataFrame, output_col: str
) -> DataFrame:
    def lookup_boundary_words(texts: DataFrame) -> DataFrame:
        boundary_words = F.transform(
            _pieces(F.col("text")),
            lambda s: F.array(_word(_first_token(s)), _word(_last_token(s))),
        )
        text_words = texts.select(
            "digest",
            F.explode(F.array_distinct(F.flatten(boundary_words))).alias("word"),
        )
        words_by_kind = (
            F.collect_list(F.when(F.col("kind") == kind, F.col("word"))).alias(
                f"_{kind}"
            )
            for kind in _WORD_KINDS
        )
        return text_words.join(words, "word").groupBy("digest").agg(*words_by_kind)

    sentences = _sentences(
        F.col("text"),
        lambda word, kind: F.array_contains(F.nvl(f"_{kind}", F.array()), word),
    )
    notes_with_words = compute_per_distinct_text(notes, "text", lookup_boundary_words)
    return notes_with_words.withColumn(output_col, sentences).drop(
        *(f"_{kind}" for kind in _WORD_KINDS)
    )


def _is_leading_abbreviation(
    token: Column, is_kind: Callable[[Column, str], Column]
) -> Column:
    return token.rlike(r"(?:\A|\()\p{Lu}\.\z") | (
        _ends_with_period(token) & is_kind(_word(token), "leading")
    )


def _sentences(text: Column, is_kind: Callable[[Column, str], Column]) -> Column:
    def continues_sentence(token: Column, next_segment: Column) -> Column:
        is_ambiguous = token.rlike(rf"(?:\.\.|{_CLOSING_PUNCTUATION})\z") | (
            _ends_with_period(token) & is_kind(_word(token), "closing")
        )
        next_is_starter = _is_capitalised(next_segment) & is_kind(
            _word(_first_token(next_segment)), "starter"
        )
        return (
            next_segment.rlike(rf"\A{_OPENING_PUNCTUATION}\p{{Ll}}") & is_ambiguous
        ) | (_is_leading_abbreviation(token, is_kind) & ~next_is_starter)

    def merge_segments(segments: Column) -> Column:
        def get_sentence_end(segment: Column, index: Column) -> Column:
            continues = bind_once(
                _last_token(segment),
                lambda token: continues_sentence(token, F.get(segments, index + 1)),
            )
            return F.when((index + 1 == F.size(segments)) | ~continues, index + 1)

        def build_sentence(ends: Column, end: Column, index: Column) -> Column:
            start = F.zeroifnull(F.get(ends, index - 1))
            joined = F.array_join(F.slice(segments, start + 1, end - start), "")
            return F.regexp_extract(joined, rf"(?s)\A.*[^{WHITESPACE_CHARS}]", 0)

        ends = F.filter(F.transform(segments, get_sentence_end), F.isnotnull)
        return bind_once(
            ends,
            lambda ends: F.transform(
                ends, lambda end, index: build_sentence(ends, end, index)
            ),
        )

    return bind_once(_pieces(text), merge_segments)


def _count_tokens(notes: DataFrame) -> DataFrame:
    """Count token occurrences. Tokens that end in a sentence terminator are counted per following token."""
    # Prepend a terminator so that the first word of a note also follows an unambiguous boundary.
    matches = F.regexp_extract_all(
        F.concat(F.lit("! "), "text"), F.lit(_TOKEN_OR_PAIR), 1
    )
    counts = (
        notes.select(F.explode(matches).alias("written")).groupBy("written").count()
    )
    tokens = F.regexp_extract_all("written", F.lit(_TOKEN), 0)
    token = F.get(tokens, 0)
    next_token = F.get(tokens, 1)
    return counts.select(
        F.col("count").alias("n"),
        _word(token).alias("word"),
        _ends_with_period(token).alias("has_stop"),
        _is_capitalised(token).alias("is_capitalised"),
        _word(next_token).alias("next_word"),
        _is_capitalised(next_token).alias("next_is_capitalised"),
        next_token.rlike(rf"\A{_OPENING_PUNCTUATION}[\p{{Ll}}\p{{N}}]").alias(
            "next_is_small"
        ),
    )


def _find_sentence_starters(counts: DataFrame) -> DataFrame:
    """Return the words that are capitalised after unambiguous boundaries but rarely mid-sentence."""
    n, starts = F.col("n"), F.col("starts")
    is_unambiguous = ~(
        F.col("has_stop") & (F.col("suspect") | F.col("word").rlike(r"\A\p{L}\z"))
    )
    all_capitalised = counts.filter(F.col("is_capitalised")).select(
        "word", F.lit(0).alias("starts"), n.alias("inside")
    )
    after_terminator = counts.filter(F.col("next_is_capitalised")).select(
        "next_word", F.when(is_unambiguous, n), -n
    )
    return (
        all_capitalised.union(after_terminator)
        .groupBy("word")
        .agg(F.sum(starts).alias("starts"), F.sum("inside").alias("inside"))
        .filter(
            starts
            >= F.greatest(
                _MIN_STARTER_SHARE * (starts + F.col("inside")),
                F.lit(_MIN_STARTER_COUNT),
            )
        )
    )


def _find_abbreviations(counts: DataFrame, starters: DataFrame) -> DataFrame:
    """Return the candidates whose period is often followed by a lowercase letter, a number or a name.

    An ordinary word that happens to be mostly sentence-final is followed by starters instead.
    Occurrences before an all-caps token are uninformative and are ignored.
    """
    has_case_signal = F.col("next_is_small") | F.col("next_is_capitalised")
    informative_counts = counts.filter(
        F.col("suspect") & F.col("has_stop") & has_case_signal
    )
    ends_sentence = F.col("next_is_capitalised") & F.col("kind").isNotNull()
    uses, endings = F.col("uses"), F.col("endings")
    n_letters = F.length(F.replace("word", F.lit(".")))
    return (
        informative_counts.join(
            starters.withColumnRenamed("word", "next_word"), "next_word", "left"
        )
        .groupBy("word")
        .agg(
            F.sum("n").alias("uses"),
            F.sum(ends_sentence.cast("int") * F.col("n")).alias("endings"),
        )
        .filter(
            (endings + _UNCERTAINTY_FACTOR) / (uses + _UNCERTAINTY_FACTOR)
            <= F.pow(_ENDINGS_ALLOWED_PER_LETTER, n_letters - 1)
        )
        .select(
            "word",
            F.when(endings < _MIN_CLOSING_SHARE * uses, "leading")
            .otherwise("closing")
            .alias("kind"),
        )
    )


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_SEGMENT), 0)


def _first_token(segment: Column) -> Column:
    return F.regexp_extract(segment, _TOKEN, 0)


def _last_token(segment: Column) -> Column:
    return F.regexp_extract(
        segment, rf"(?s)\A.*(?<![^{WHITESPACE_CHARS}])({_TOKEN})", 1
    )


def _word(token: Column) -> Column:
    """Lowercase a token and strip its surrounding punctuation."""
    return F.lower(F.regexp_extract(token, r"[\p{L}\p{N}](?:.*[\p{L}\p{N}])?", 0))


def _ends_with_period(token: Column) -> Column:
    return token.endswith(".") & ~token.endswith("..")


def _is_capitalised(token: Column) -> Column:
    return token.rlike(rf"\A{_OPENING_PUNCTUATION}\p{{Lu}}(?![\p{{Lu}}.])")
