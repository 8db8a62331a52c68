"""Helpers for ragged arrays: variable-length sequences stored as one flat array plus start offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use a few dozen times the memory of their input text, so limit the text per batch.
MAX_BATCH_BYTES = 2 << 20
# Fibonacci hashing constant (2^64 / golden ratio): an odd multiplier that mixes every bit into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def to_flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and zero-based offsets of a string or binary column, which must have no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets. Inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_invalid_utf8(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of invalid UTF-8 bytes, validating each text separately."""
    texts = to_binary_array(data, offsets).to_pylist()
    sanitized = b"".join(
        text.decode(errors="surrogateescape").encode(errors="replace") for text in texts
    )
    return np.flatnonzero(np.frombuffer(sanitized, np.uint8) != data)


def flat_items(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list column and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order of ``keys``, the distinct keys, and the group offsets in that order."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    return order, keys[order[group_starts]], np.append(group_starts, len(keys))


def sliding_uint64(
    data: np.ndarray, padding: int = 0, byte_order: str = "<"
) -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, with ``padding`` zero-filled positions past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=(1,))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding each slice's last item, is below ``limit``."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``MAX_BATCH_BYTES`` of ``column`` each. Individual values are never split."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), MAX_BATCH_BYTES
        ):
            yield batch[rows]
