"""Vectorized word counting and replacement for a batch of texts. Python code runs only per distinct word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from notetriage.kernels.portions import apply_in_chunks

WordReplacer = Callable[[str], str | None]

# Placeholder for one substituted or missing letter in a word pattern.
_LETTER_WILDCARD = "\0"
_WORD_CACHE_SIZE = 100_000
# Tokenizing a text takes roughly 20 times its size in memory.
_CHUNK_BYTES = 1 << 19


def replace_words(texts: pa.Array, substitute: WordReplacer) -> pa.StructArray:
    """Replace each run of letters by looking up its lowercase form, and return ``struct<text, n_replaced>``."""
    return apply_in_chunks(
        partial(_replace_words, substitute=substitute),
        texts,
        pc.binary_length(texts),
        _CHUNK_BYTES,
    )


def _replace_words(texts: pa.Array, substitute: WordReplacer) -> pa.StructArray:
    segments, text_offsets = _split_at_word_boundaries(texts)
    encoded = segments.dictionary_encode()
    rewritten = [
        _rewrite_segment(segment, substitute)
        for segment in encoded.dictionary.to_pylist()
    ]
    new_segments = pa.array([text for text, _ in rewritten], pa.string()).take(
        encoded.indices
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(text_offsets, new_segments, mask=texts.is_null()), ""
    )
    segment_counts = np.array([n for _, n in rewritten], np.int32)[
        encoded.indices.to_numpy()
    ]
    cumulative_counts = np.concatenate([[0], np.cumsum(segment_counts)])[text_offsets]
    counts = pa.array(np.diff(cumulative_counts), pa.int32())
    return pa.StructArray.from_arrays([joined, counts], ["text", "n_replaced"])


def count_words(texts: pa.Array) -> pa.RecordBatch:
    """Return ``(word, n_occurrences)`` for each distinct lowercased run of letters."""
    segments, _ = _split_at_word_boundaries(texts)
    counts: Counter[str] = Counter()
    for segment, n in zip(
        *(column.to_pylist() for column in segments.value_counts().flatten())
    ):
        for word in filter(str.isalpha, _split_letter_runs(segment)):
            counts[word.lower()] += n
    columns = [
        pa.array(counts.keys(), pa.string()),
        pa.array(counts.values(), pa.int64()),
    ]
    return pa.record_batch(columns, ["word", "n_occurrences"])


def distinct_words(texts: pa.Array) -> pa.ListArray:
    """Return the lowercased words that ``replace_words`` would look up in each text. Duplicates are possible."""
    segments, text_offsets = _split_at_word_boundaries(texts)
    encoded = segments.dictionary_encode()
    segment_words = [
        [run.lower() for run in _split_letter_runs(segment) if run.isalpha()]
        for segment in encoded.dictionary.to_pylist()
    ]
    text_ids = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
    pairs = np.unique(
        text_ids << 32 | encoded.indices.to_numpy()[text_offsets[0] : text_offsets[-1]]
    )
    word_lists = pa.array(segment_words, pa.list_(pa.string())).take(pairs & 0xFFFFFFFF)
    pair_offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        word_lists.offsets.take(pair_offsets), word_lists.values
    )


def exact_matcher(replacements: Mapping[str, str]) -> WordReplacer:
    return replacements.get


def one_edit_corrector(frequencies: Mapping[str, int], min_length: int) -> WordReplacer:
    """Build a spelling corrector that maps an unknown word to the most frequent known word at edit distance 1."""
    ranked_words = sorted(frequencies, key=lambda word: (-frequencies[word], word))
    max_length = max(map(len, ranked_words), default=0)
    best_rank_by_pattern: dict[str, int] = {}
    for rank, word in enumerate(ranked_words):
        best_rank_by_pattern[word] = rank
        for i in range(len(word)):
            best_rank_by_pattern.setdefault(
                word[:i] + _LETTER_WILDCARD + word[i + 1 :], rank
            )

    @lru_cache(_WORD_CACHE_SIZE)
    def correct(word: str) -> str | None:
        if len(word) < min_length or word in frequencies or len(word) > max_length + 1:
            return None
        patterns = [word + _LETTER_WILDCARD]
        for i, letter in enumerate(word):
            prefix, suffix = word[:i], word[i + 1 :]
            patterns += (
                prefix + suffix,
                f"{prefix}{_LETTER_WILDCARD}{suffix}",
                f"{prefix}{_LETTER_WILDCARD}{letter}{suffix}",
            )
        ranks = [
            best_rank_by_pattern[pattern]
            for pattern in best_rank_by_pattern.keys() & patterns
        ]
        return ranked_words[min(ranks)] if ranks else None

    return correct


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into alternating word and separator segments, and return them with each text's segment offset.

    All non-ASCII bytes are treated as letters at this stage, so multi-byte characters are never split.
    """
    filled = _sanitize_utf8(texts.fill_null("")).cast(pa.large_string())
    _, offset_buffer, data = filled.buffers()
    starts = np.frombuffer(offset_buffer, np.int64)[filled.offset :][: len(filled) + 1]
    may_be_letter = np.array(
        [byte >= 0x80 or chr(byte).isalpha() for byte in range(256)]
    )
    in_word = may_be_letter[np.frombuffer(data, np.uint8)[: starts[-1]]]
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[starts] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int64)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return segments, np.searchsorted(boundaries, starts)


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with replacement characters, since Spark strings can hold arbitrary bytes."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    return texts


def _split_letter_runs(segment: str) -> list[str]:
    """Split a segment into runs of Unicode letters and runs of other characters."""
    return (
        [segment]
        if segment.isascii()
        else ["".join(run) for _, run in groupby(segment, str.isalpha)]
    )


def _rewrite_segment(segment: str, substitute: WordReplacer) -> tuple[str, int]:
    text, n_replaced = "", 0
    for run in _split_letter_runs(segment):
        replacement = substitute(run.lower()) if run.isalpha() else None
        text += run if replacement is None else replacement
        n_replaced += replacement is not None
    return text, n_replaced
