"""Vectorized byte-pair encoding (BPE) of a batch of words, stored as one ragged array of symbols.

Standard BPE merges the leftmost lowest-ranked pair until no merge applies, which takes one iteration
per merge. Two properties keep the iteration count low even for long words, without changing the result:

* A token is always formed by the same merges as when its text is encoded alone, so the adjacent symbols
  that can end up in one token are known in advance. Sequences are split between all other symbols, and
  the segments are processed in parallel.
* All lowest-ranked pairs in a sequence can merge in one iteration, unless the resulting token is
  *eager*, meaning it can merge again at the same or a lower rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from notetriage.llm import ragged

# Sentinel rank for adjacent symbols that cannot merge directly.
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Index of the pair table's last row, a sentinel for adjacent symbols that can never be in the same token.
_BOUNDARY = -1


def build_merge_tables(ranks: Mapping[str, int]) -> dict:
    """Build the ``PairMerger`` constructor arguments as plain data that can be broadcast.

    Symbol IDs start at 0: tokens in input order, followed by characters that only occur inside
    tokens. Two symbols can merge if their concatenation is a token.
    """
    alphabet = sorted({char for token in ranks for char in token})
    symbol_ids = {
        text: index for index, text in enumerate(dict.fromkeys([*ranks, *alphabet]))
    }
    children = {
        token: parts
        for token in ranks
        if len(parts := _apply_bpe_merges(token, ranks, fewest=2)) == 2
    }

    def iter_edge_ids(symbol: str, side: int) -> Iterator[int]:
        yield symbol_ids[symbol]
        if symbol in children:
            yield from iter_edge_ids(children[symbol][side], side)

    eager_ranks = {
        ranks[child]
        for token in children
        for child in children[token]
        if child in children and ranks[child] >= ranks[token]
    }
    adjacent_pairs = (
        pair
        for left, right in children.values()
        for pair in product(iter_edge_ids(left, 1), iter_edge_ids(right, 0))
    )
    pair_table = dict.fromkeys(
        (left << 32 | right for left, right in adjacent_pairs),
        (_NO_MERGE_RANK, 0, False),
    )
    for token, (left, right) in children.items():
        pair_table[symbol_ids[left] << 32 | symbol_ids[right]] = (
            ranks[token],
            symbol_ids[token],
            ranks[token] in eager_ranks,
        )
    splits_at_spaces = not any(" " in token.lstrip(" ") for token in ranks)
    return {
        "pairs": np.array(list(pair_table), np.int64),
        "outcomes": np.array(
            [*pair_table.values(), (_NO_MERGE_RANK, 0, False)], np.int32
        ).T.copy(),
        "alphabet": {ord(char): symbol_ids[char] for char in alphabet},
        "symbol_count": len(symbol_ids),
        "splits_at_spaces": splits_at_spaces,
        "space_period": _space_period(ranks) if splits_at_spaces else 0,
    }


def _apply_bpe_merges(
    text: str, ranks: Mapping[str, int], fewest: int = 1
) -> list[str]:
    """Apply BPE merges one at a time. Intended for the short strings used to build the merge tables."""
    symbols = list(text)
    while len(symbols) > fewest:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(symbols)
        ]
        if (min_rank := min(pair_ranks)) == math.inf:
            break
        index = pair_ranks.index(min_rank)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


def _space_period(ranks: Mapping[str, int]) -> int:
    """Return the length of the token that repeats at the start of every long run of spaces, or 0 if none does."""
    space_token = max(
        (token for token in ranks if not token.strip(" ")), key=len, default=" "
    )
    period = len(space_token)
    encoded_runs = [
        _apply_bpe_merges(" " * length, ranks)
        for length in range(2 * period - 1, 3 * period)
    ]
    is_separable = not any(
        token.startswith("  ") and token.strip(" ") for token in ranks
    )
    return (
        period
        if is_separable
        and encoded_runs[1] == [space_token] * 2
        and all(run[0] == space_token for run in encoded_runs)
        else 0
    )


class PairMerger:
    def __init__(
        self, pairs, outcomes, alphabet, symbol_count, splits_at_spaces, space_period
    ):
        self._pairs = pd.Index(pairs)
        self._ranks, self._results, self._eager = outcomes
        self._symbol_of = np.full(max(alphabet) + 2, symbol_count)
        self._symbol_of[list(alphabet)] = list(alphabet.values())
        self._splits_at_spaces = splits_at_spaces
        self._space_period = space_period

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that no merge can cross, including the start of each text."""
        is_space = data == ord(" ")
        is_start = is_space & ~np.roll(is_space, 1) & self._splits_at_spaces
        is_start[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(is_start)
        if not (period := self._space_period):
            return starts

        lengths = np.diff(starts, append=len(data))
        long_indices = np.flatnonzero(lengths >= 3 * period)
        long_words = (
            ragged.to_binary_array(data, np.append(starts, len(data)))
            .take(long_indices)
            .view(pa.string())
        )
        n_spaces = (
            lengths[long_indices]
            - pc.binary_length(pc.ascii_ltrim(long_words, " ")).to_numpy()
        )
        n_splits = np.maximum(n_spaces // period - 2, 0)
        split_offsets = np.repeat(
            starts[long_indices], n_splits
        ) + period * ragged.concat_ranges(1, n_splits)
        return np.insert(starts, np.repeat(long_indices + 1, n_splits), split_offsets)

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode UTF-8 words and return the symbol IDs, their byte offsets and each word's offset into the IDs.

        Words must be non-empty. Out-of-vocabulary characters get an ID greater than all known symbol IDs.
        """
        data, offsets = ragged.to_flat_bytes(words)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        symbols = self._symbol_of[np.minimum(code_points, len(self._symbol_of) - 1)]
        pair_ids = self._look_up(symbols, np.roll(symbols, -1))
        pair_ids[np.searchsorted(char_offsets, offsets[1:]) - 1] = _BOUNDARY

        keep_mask = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols))
        while len(positions):
            positions, pair_ids = self._step(symbols, keep_mask, positions, pair_ids)
        byte_offsets = np.append(char_offsets[keep_mask], len(data))
        return symbols[keep_mask], byte_offsets, np.searchsorted(byte_offsets, offsets)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _step(
        self,
        symbols: np.ndarray,
        keep_mask: np.ndarray,
        positions: np.ndarray,
        pair_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pairs in every unfinished sequence.

        ``positions`` indexes the remaining symbols of those sequences, and ``pair_ids`` holds the pair
        table row for each symbol and its successor. Only the two pairs adjacent to a merge are looked
        up again.
        """
        ranks = self._ranks[pair_ids]
        sequence_starts = np.flatnonzero(np.roll(pair_ids == _BOUNDARY, 1))
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, sequence_starts),
            np.diff(sequence_starts, append=len(pair_ids)),
        )
        is_active = min_ranks != _NO_MERGE_RANK
        candidates = np.flatnonzero((ranks == min_ranks) & is_active)
        overlap_start = np.maximum.accumulate(
            np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
        )
        selected = candidates[(candidates - overlap_start) & 1 == 0]
        if (is_eager := self._eager[pair_ids[selected]] > 0).any():
            selected = selected[
                ~is_eager
                | ragged.run_start_mask(
                    np.searchsorted(sequence_starts, selected, "right")
                )
            ]

        symbols[positions[selected]] = self._results[pair_ids[selected]]
        keep_mask[positions[selected + 1]] = is_active[selected + 1] = False
        pair_ids[selected] = pair_ids[selected + 1]
        is_changed = np.zeros(len(pair_ids), bool)
        is_changed[selected] = is_changed[selected - 1] = True
        active_indices = np.flatnonzero(is_active)
        positions = positions[active_indices]
        pair_ids = pair_ids[active_indices]
        stale_indices = np.flatnonzero(
            is_changed[active_indices] & (pair_ids != _BOUNDARY)
        )
        pair_ids[stale_indices] = self._look_up(
            symbols[positions[stale_indices]], symbols[positions[stale_indices + 1]]
        )
        return positions, pair_ids
