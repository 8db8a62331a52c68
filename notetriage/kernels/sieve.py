"""Prefiltering of candidate keyword matches with a Bloom filter of keyword prefixes.

Starting at every byte offset of a text, a hash is extended four bytes at a time while it may match a keyword prefix.
There are no false negatives, but candidates may be false positives and must be verified against the keywords.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The filter is assembled from segments of this many bits.
FILTER_SEGMENT_BITS = 1 << 23

_STRIDE = 4
# Hash function IDs: one for a keyword prefix, one for a keyword ending within a stride, and several for a full keyword.
_BEGINS, _ENDS_SOON, *_IS_WHOLE = range(6)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 20


def required_filter_bits(n_keywords: int, n_bytes: int) -> int:
    """Return the filter size at which the keywords set at most a quarter of the bits."""
    return 4 * (n_bytes // _STRIDE + n_keywords * (1 + len(_IS_WHOLE)))


def marks(batches: Iterable[pa.RecordBatch], n_bits: int) -> Iterator[pa.RecordBatch]:
    """Hash keywords and yield ``(stretch, places)``: a filter segment ID and the bit offsets to set in it."""
    for batch in batches:
        _, words, offsets = _read(batch[0])
        positions = offsets[:-1]
        ends = offsets[1:]
        hashes = np.ones(len(batch), np.uint64)
        bit_arrays = [offsets[:0]]
        while len(positions):
            is_last = ends - positions < _STRIDE
            full_hashes = _extend_hashes(
                hashes[is_last],
                words[positions[is_last]],
                (ends - positions)[is_last].astype(np.uint64),
            )
            bit_arrays += [
                _hash_to_bit_index(hashes[is_last], _ENDS_SOON, n_bits),
                *(_hash_to_bit_index(full_hashes, kind, n_bits) for kind in _IS_WHOLE),
            ]
            positions, ends, hashes = (
                positions[~is_last] + _STRIDE,
                ends[~is_last],
                _extend_hashes(hashes[~is_last], words[positions[~is_last]], _STRIDE),
            )
            bit_arrays.append(_hash_to_bit_index(hashes, _BEGINS, n_bits))
        bit_indices = np.sort(np.concatenate(bit_arrays))
        segment_ids, bit_offsets = np.divmod(
            bit_indices[np.diff(bit_indices, prepend=-1) > 0], FILTER_SEGMENT_BITS
        )
        segment_starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
        offset_lists = pa.ListArray.from_arrays(
            np.append(segment_starts, len(bit_offsets)), bit_offsets.astype(np.int32)
        )
        yield pa.record_batch(
            {"stretch": segment_ids[segment_starts], "places": offset_lists}
        )


def stretch_of(marked: pa.Table) -> pa.Table:
    """Merge the bit offsets of one filter segment into a packed bitmap, returned as ``(stretch, bits)``."""
    bits = np.zeros(FILTER_SEGMENT_BITS, bool)
    bits[marked["places"].combine_chunks().flatten().to_numpy()] = True
    return pa.table(
        {
            "stretch": marked["stretch"][:1],
            "bits": [np.packbits(bits, bitorder="little").tobytes()],
        }
    )


def assemble_filter(segments: Iterable[tuple], n_bits: int) -> np.ndarray:
    bloom_filter = np.zeros(
        (n_bits // FILTER_SEGMENT_BITS, FILTER_SEGMENT_BITS // 8), np.uint8
    )
    for segment_id, bits in segments:
        bloom_filter[segment_id] = np.frombuffer(bits, np.uint8)
    return bloom_filter.ravel()


def find_candidates(
    batches: Iterable[pa.RecordBatch], bloom_filter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Scan ``(number, pieces)`` rows of text fragments and yield ``(number, candidate, places)``.

    ``places`` holds the index of the fragment containing each occurrence of the candidate.
    """
    for row_ids, fragment_lists in (batch.columns for batch in batches):
        fragments = fragment_lists.flatten()
        sizes = fragment_lists.value_lengths().fill_null(0).to_numpy()
        row_ids = np.repeat(row_ids.to_numpy(), sizes)
        positions = (
            np.arange(len(fragments)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ).astype(np.int32)
        data, words, offsets = _read(fragments)
        # Split chunks on row boundaries so that each candidate is emitted only once per row.
        row_starts = offsets[np.cumsum(sizes) - sizes]
        chunk_starts = row_starts[np.diff(row_starts // _CHUNK_BYTES, prepend=-1) > 0]
        for first, end in pairwise([*chunk_starts, offsets[-1]]):
            for starts, lengths in _scan_range(words, first, end, bloom_filter):
                fragment_idx = np.searchsorted(offsets, starts, "right") - 1
                in_bounds = starts + lengths <= offsets[fragment_idx + 1]
                fragment_idx = fragment_idx[in_bounds]
                substrings = _extract_substrings(
                    data, starts[in_bounds], lengths[in_bounds]
                )
                candidates = pa.table(
                    {
                        "number": row_ids[fragment_idx],
                        "candidate": substrings,
                        "place": positions[fragment_idx],
                    }
                )
                grouped = candidates.group_by(
                    ["number", "candidate"], use_threads=False
                ).aggregate([("place", "list")])
                yield from grouped.rename_columns({"place_list": "places"}).to_batches()


def _scan_range(
    words: np.ndarray, first: int, end: int, bloom_filter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starts and lengths of filter hits between two byte offsets, one stride of lengths at a time."""

    def probe_filter(hashes: np.ndarray, kind: int) -> np.ndarray:
        bit_indices = _hash_to_bit_index(hashes, kind, 8 * len(bloom_filter))
        return np.flatnonzero(
            (
                bloom_filter.take(bit_indices >> 3)
                >> (bit_indices.astype(np.uint8) & 7)
                & 1
            ).view(bool)
        )

    words = np.ascontiguousarray(words[first : end + 1])
    positions, hashes, prefix_length = (
        np.arange(end - first),
        np.ones(end - first, np.uint64),
        0,
    )
    while len(positions):
        ending_idx = (
            probe_filter(hashes, _ENDS_SOON)
            if prefix_length or len(probe_filter(hashes[:1], _ENDS_SOON))
            else positions[:0]
        )
        starts = []
        lengths = []
        prefix_hashes = hashes[ending_idx]
        next_words = words[positions[ending_idx]]
        for suffix_length in range(0 if prefix_length else 1, _STRIDE):
            full_hashes = _extend_hashes(prefix_hashes, next_words, suffix_length)
            candidate_idx = ending_idx
            for kind in _IS_WHOLE:
                hits = probe_filter(full_hashes, kind)
                full_hashes = full_hashes[hits]
                candidate_idx = candidate_idx[hits]
            starts.append(first + positions[candidate_idx] - prefix_length)
            lengths.append(np.full(len(candidate_idx), prefix_length + suffix_length))
        if any(map(len, starts)):
            yield np.concatenate(starts), np.concatenate(lengths)
        n_in_bounds = np.searchsorted(positions, len(words) - _STRIDE)
        hashes = _extend_hashes(
            hashes[:n_in_bounds], words.take(positions[:n_in_bounds]), _STRIDE
        )
        hits = probe_filter(hashes, _BEGINS)
        positions, hashes, prefix_length = (
            positions[hits] + _STRIDE,
            hashes[hits],
            prefix_length + _STRIDE,
        )


def _read(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strings' bytes, a view of the 32-bit word at every byte offset, and the string offsets."""
    filled = strings.fill_null("").cast(pa.large_string())
    _, offsets, content = filled.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
        if len(filled)
        else np.array([0])
    )
    data = np.append(
        np.frombuffer(content or b"", np.uint8)[: offsets[-1]],
        np.zeros(_STRIDE, np.uint8),
    )
    return data, np.ndarray(offsets[-1] + 1, "<u4", data, strides=1), offsets


def _extend_hashes(
    hashes: np.ndarray, words: np.ndarray, n_bytes: int | np.ndarray
) -> np.ndarray:
    """Mix the first ``n_bytes`` of each 32-bit word into the corresponding hash."""
    sentinel_bit = np.uint64(1) << 8 * n_bytes
    mixed = (hashes ^ (words & (sentinel_bit - 1) | sentinel_bit)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)


def _hash_to_bit_index(hashes: np.ndarray, kind: int, n_bits: int) -> np.ndarray:
    multiplier = np.uint64(pow(int(_HASH_MULTIPLIER), kind + 1, 1 << 64))
    return ((hashes * multiplier >> 32) * n_bits >> 32).view(np.int64)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths))
    content = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
