"""Single-pass matching of large keyword sets using the Aho-Corasick algorithm (1975)."""

from __future__ import annotations

from collections import Counter
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa

KEYWORD_HITS_TYPE = pa.struct(
    {
        "n_keywords": pa.int64(),
        "n_occurrences": pa.int64(),
        "longest": pa.string(),
        "places": pa.list_(pa.int32()),
    }
)

# An automaton that yields keyword indices, and the array they refer to, sorted longest first, then lexicographically.
KeywordIndex = tuple[ahocorasick.Automaton, pa.Array]


def build_index(table: pa.Table) -> KeywordIndex:
    sorted_keywords = sorted(
        table["keyword"].to_pylist(), key=lambda keyword: (-len(keyword), keyword)
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for rank, keyword in enumerate(sorted_keywords):
        automaton.add_word(keyword, rank)
    automaton.make_automaton()
    return automaton, pa.array(sorted_keywords, pa.string())


def find_keywords(
    index: KeywordIndex, texts: pa.Array, sentences: pa.Array
) -> pa.StructArray:
    """Return a ``KEYWORD_HITS_TYPE`` struct per text, including matching sentence indices, or null if nothing matches."""
    automaton, sorted_keywords = index

    def find_hits(text: str | None, text_sentences: pa.ListScalar) -> tuple | None:
        counts = (
            Counter(map(itemgetter(1), automaton.iter(text)))
            if text and len(sorted_keywords)
            else None
        )
        if not counts:
            return None
        sentence_indices = [
            i
            for i, sentence in enumerate(text_sentences.as_py())
            if any(automaton.iter(sentence))
        ]
        return (
            len(counts),
            counts.total(),
            sorted_keywords[min(counts)].as_py(),
            sentence_indices,
        )

    return pa.array(map(find_hits, texts.to_pylist(), sentences), KEYWORD_HITS_TYPE)


def flag_sentences(index: KeywordIndex, sentences: pa.Array) -> pa.Array:
    """Flag the sentences in each list that contain a keyword. A null list yields an empty list."""
    automaton, sorted_keywords = index
    flags = [
        len(sorted_keywords) > 0 and any(automaton.iter(sentence))
        for sentence in sentences.flatten().to_pylist()
    ]
    offsets = np.append(0, np.cumsum(sentences.value_lengths().fill_null(0).to_numpy()))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(flags, pa.bool_())
    )
