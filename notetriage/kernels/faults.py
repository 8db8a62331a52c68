"""Per-record error isolation, so that one bad text does not fail its entire batch."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def apply_with_error_capture(
    func: Callable[[pa.Array], pa.StructArray], texts: pa.Array, tolerant: bool
) -> pa.StructArray:
    """Apply ``func`` to a batch and append a ``fault`` field to the result.

    If ``tolerant``, a failing batch is bisected recursively to isolate the failing texts. Each of these gets the
    result for null input, with the exception type in ``fault``. The message is omitted because it might contain
    note text. If ``func`` also fails on null input, the failure is not data-specific and the error is raised.
    """
    try:
        result, error_type = func(texts), None
    except Exception as error:
        if not tolerant:
            raise
        if len(texts) > 1:
            halves = np.array_split(np.arange(len(texts)), 2)
            return pa.concat_arrays(
                [
                    apply_with_error_capture(func, texts.take(half), tolerant)
                    for half in halves
                ]
            )
        result, error_type = func(pa.nulls(1, texts.type)), type(error).__name__
    error_types = pa.repeat(pa.scalar(error_type, pa.string()), len(texts))
    return pa.StructArray.from_arrays(
        [*result.flatten(), error_types],
        [*(field.name for field in result.type), "fault"],
    )
