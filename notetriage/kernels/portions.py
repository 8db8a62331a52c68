"""Chunked processing that keeps worker memory independent of batch size."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    rows: pa.Array,
    sizes: pa.Array,
    chunk_size: int,
) -> pa.Array:
    """Apply a row-wise function to chunks of whole rows whose ``sizes`` sum to roughly ``chunk_size``."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // chunk_size
    bounds = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(rows)]
    return pa.concat_arrays(
        [func(pa.concat_arrays([rows[start:end]])) for start, end in pairwise(bounds)]
    )
