"""Test batching of search trials when a dense array holds only a few trials' coefficients. Inputs are synthetic."""

import numpy as np
import pytest
from notetriage.learning.optimizer import batch_trials


@pytest.mark.parametrize(
    "room, sizes", [(60, [60]), (25, [25, 25, 10]), (5, [5] * 12), (4, [60]), (0, [60])]
)
def test_batch_trials_splits_only_when_few_batches_are_needed(room, sizes):
    batches = batch_trials(range(60), width=1000, max_dense=1000 * room + 999)
    assert list(map(len, batches)) == sizes
    assert [trial for batch in batches for trial in batch] == list(range(60))
