"""Matching and replacement of multi-token dictionary entries in a batch of texts.

A token is a run of letters, a run of whitespace, or any other single character. A match must not be adjacent
to a letter, so it always starts and ends on a token boundary. Candidate spans are extended one token at a time
while they are a prefix of some entry, and only distinct spans are looked up in Python.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OTHER, _LETTERS, _SPACE = range(3)


class _TokenizedBatch:
    """Dictionary-encoded tokens. Token ``i`` is ``written[ids[i]]``, and text ``j`` starts at token ``offsets[j]``."""

    def __init__(self, texts: pa.Array):
        filled = texts.fill_null("")
        concatenated = "".join(filled.to_pylist())
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<i4")
        utf8_bytes = concatenated.encode()
        class_lookup = np.bincount(code_points).astype(bool).astype(np.uint8)
        distinct_chars = map(chr, np.flatnonzero(class_lookup))
        class_lookup[class_lookup > 0] = [
            _LETTERS if char.isalpha() else _SPACE if char.isspace() else _OTHER
            for char in distinct_chars
        ]

        char_classes = np.append(class_lookup[code_points], np.uint8(_OTHER))
        text_starts = np.append(0, np.cumsum(pc.utf8_length(filled).to_numpy()))
        is_boundary = (char_classes != np.roll(char_classes, 1)) | (
            char_classes == _OTHER
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes + b"\0", np.uint8) & 0xC0 != 0x80
        )[boundaries].astype(np.int32)
        tokens = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)
        )
        encoded = tokens.dictionary_encode()
        self.written = encoded.dictionary
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.offsets = np.searchsorted(boundaries, text_starts)

        self.is_last = np.zeros(len(tokens), bool)
        self.is_last[self.offsets[self.offsets > 0] - 1] = True
        is_non_letter = char_classes[boundaries[:-1]] != _LETTERS
        self.may_begin, self.may_end = (
            np.roll(is_non_letter | self.is_last, 1),
            np.roll(is_non_letter, -1) | self.is_last,
        )


class PhraseDictionary:
    """Maps phrases to expansions. Entries must be lowercase, and a single space matches any run of whitespace."""

    def __init__(self, expansions: Mapping[str, str]):
        self._expansions = expansions
        self._entries = sorted(expansions)

    def replace(self, texts: pa.Array) -> pa.StructArray:
        """Replace leftmost-longest matches and return ``struct<text, n_replaced, n_compound>``."""
        tokens = _TokenizedBatch(texts)
        longest_matches = {}
        for starts, ends, entry_ids in self._matches(tokens):
            longest_matches.update(
                zip(starts.tolist(), zip(ends.tolist(), entry_ids.tolist()))
            )

        ids = tokens.ids.copy()
        expansions = [""]
        cursor = 0
        replaced_starts, compound_starts = [], []
        for start, (end, entry_id) in sorted(longest_matches.items()):
            if start >= cursor:
                entry, cursor = self._entries[entry_id], end + 1
                ids[start:cursor] = len(tokens.written)
                ids[start] += len(expansions)
                expansions.append(self._expansions[entry])
                replaced_starts.append(start)
                compound_starts += [] if entry.isalpha() else [start]

        output_tokens = pa.concat_arrays([tokens.written, pa.array(expansions)]).take(
            ids
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                tokens.offsets, output_tokens, mask=texts.is_null()
            ),
            "",
        )
        counts = (
            np.diff(np.searchsorted(starts, tokens.offsets)).astype(np.int32)
            for starts in (replaced_starts, compound_starts)
        )
        return pa.StructArray.from_arrays(
            [joined, *counts], ["text", "n_replaced", "n_compound"]
        )

    def held_by(self, texts: pa.Array) -> pa.ListArray:
        """Return ``struct<abbreviation, expansion>`` for the distinct entries that match anywhere in each text."""
        tokens = _TokenizedBatch(texts)
        matches_by_text = [set() for _ in range(len(texts))]
        for starts, _, entry_ids in self._matches(tokens):
            for text_idx, entry_id in zip(
                np.searchsorted(tokens.offsets, starts, "right") - 1, entry_ids
            ):
                matches_by_text[text_idx].add(
                    (self._entries[entry_id], self._expansions[self._entries[entry_id]])
                )
        return pa.array(
            map(list, matches_by_text),
            pa.list_(
                pa.struct({"abbreviation": pa.string(), "expansion": pa.string()})
            ),
        )

    def _matches(
        self, tokens: _TokenizedBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start tokens, inclusive end tokens and entry IDs of all matches, by increasing token count."""
        normalized = pa.array(
            [
                " " if token.isspace() else token.lower()
                for token in tokens.written.to_pylist()
            ],
            pa.string(),
        )
        starts = ends = np.flatnonzero(tokens.may_begin)
        spans, span_ids = normalized, tokens.ids[starts]
        while len(starts):
            entry_ids, is_prefix = np.array(
                [self._look_up(span) for span in spans.to_pylist()]
            ).T[:, span_ids]
            matched = (entry_ids >= 0) & tokens.may_end[ends]
            yield starts[matched], ends[matched], entry_ids[matched]

            extensible = (is_prefix > 0) & ~tokens.is_last[ends]
            starts = starts[extensible]
            ends = ends[extensible] + 1
            span_keys, span_ids = np.unique(
                span_ids[extensible] * len(normalized) + tokens.ids[ends],
                return_inverse=True,
            )
            prefix_ids, last_token_ids = np.divmod(span_keys, len(normalized))
            spans = pc.binary_join_element_wise(
                spans.take(prefix_ids), normalized.take(last_token_ids), ""
            )

    def _look_up(self, stretch: str) -> tuple[int, bool]:
        """Return the ID of the entry equal to ``stretch`` (or -1), and whether it is a prefix of a longer entry."""
        next_idx = bisect_right(self._entries, stretch)
        is_prefix = next_idx < len(self._entries) and self._entries[
            next_idx
        ].startswith(stretch)
        return next_idx - 1 if stretch in self._expansions else -1, is_prefix
