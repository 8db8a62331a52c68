"""Brute-force reference implementations of the corpus operators. Document rows start with an id and a text."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from itertools import combinations, groupby

import xxhash
from pyspark.sql import DataFrame


def bag(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison, converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def find_consecutive_runs(numbers) -> list[tuple[int, int]]:
    """Return the inclusive ``(first, last)`` bounds of each run of consecutive integers."""
    grouped = groupby(enumerate(sorted(numbers)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1]) for run in (list(members) for _, members in grouped)
    ]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def repeated_spans(rows: list[tuple], length: int) -> list[tuple]:
    docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    first_seen = {}
    for sort_key, data in sorted(docs):
        for pos in range(len(data) - length + 1):
            first_seen.setdefault(data[pos : pos + length], sort_key)
    results = []
    for (doc_id, *_), (sort_key, data) in zip(rows, docs):
        starts = find_consecutive_runs(
            pos
            for pos in range(len(data) - length + 1)
            if first_seen[data[pos : pos + length]] < sort_key
        )
        removed = {pos for low, high in starts for pos in range(low, high + length)}
        remaining = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        results.append(
            (
                doc_id,
                len(data),
                [(low, high + 1) for low, high in find_consecutive_runs(removed)],
                remaining,
            )
        )
    return results


def fingerprint(text: str | None) -> int:
    words = lower_ascii(text).encode().split()
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def find_pairs_within_distance(fingerprints, distance: int) -> set[frozenset]:
    return {
        frozenset((a, b))
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def find_connected_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components


def near_copies(rows: list[tuple], distance: int = 2) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    components = find_connected_components(
        find_pairs_within_distance((value for _, value in fingerprints), distance)
    )

    def get_canonical_id(value: int) -> int | None:
        cluster = components.get(value, {value})
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in cluster and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, value, get_canonical_id(value)) for doc_id, value in fingerprints]


def compute_contamination(
    rows: list[tuple], items: list[tuple], size: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = {}
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for pos in range(max(len(item_words) - size + 1, bool(item_words))):
            ngram_index.setdefault(item_words[pos : pos + size], set()).add(item_id)
    results = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text, *_ in rows):
        candidates = (
            (pos, n)
            for n in set(map(len, ngram_index))
            for pos in range(len(words) - n + 1)
        )
        matches = [
            (pos, n) for pos, n in candidates if words[pos : pos + n] in ngram_index
        ]
        matched_positions = {
            pos + offset + 1 for pos, n in matches for offset in range(n)
        }
        matched_ids = {
            str(item_id)
            for pos, n in matches
            for item_id in ngram_index[words[pos : pos + n]]
            if item_id is not None
        }
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                find_consecutive_runs(matched_positions),
                sorted(matched_ids),
            )
        )
    return results


def allocate_by_water_filling(
    sizes: dict, weights: dict, budget: float, epochs: int
) -> dict:
    targets = {
        source: budget * sum(sizes.values()) * weights[source] / sum(weights.values())
        for source in sizes
    }
    capped = set()
    while over_cap := {
        source for source in sizes if targets[source] > epochs * sizes[source]
    }:
        excess = sum(targets[source] - epochs * sizes[source] for source in over_cap)
        capped |= over_cap
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped) or 1
        for source in sizes:
            new_target = targets[source] + excess * weights[source] / uncapped_weight
            targets[source] = epochs * sizes[source] if source in capped else new_target
    return targets


def conversations(turns: list[tuple]) -> dict:
    """Map each conversation id to its ``(role, text)`` pairs in turn order."""
    turns_by_conv = {}
    for conv_id, turn, role, text, *_ in turns:
        turns_by_conv.setdefault(conv_id, []).append(
            (-math.inf if turn is None else turn, role or "", text or "")
        )
    return {
        conv_id: [turn[1:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns_by_conv.items()
    }


def build_trie_nodes(turns_by_conv: dict) -> list[tuple]:
    rows = []

    def visit(
        conv_ids: list, depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children = {}
        for conv_id in conv_ids:
            if len(turns_by_conv[conv_id]) > depth:
                children.setdefault(turns_by_conv[conv_id][depth], []).append(conv_id)
        non_null_ids = sorted(conv_id for conv_id in conv_ids if conv_id is not None)
        min_id = min(non_null_ids, default=None)
        child_totals = [
            visit(group, depth + 1, min_id, turn[1]) for turn, group in children.items()
        ]
        totals = sum(n for n, _ in child_totals) or 1, sum(
            n for _, n in child_totals
        ) + (len(conv_ids) - 1) * len(text)
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in non_null_ids
            if len(turns_by_conv[conv_id]) == depth
        )
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (min_id, depth, parent, len(conv_ids), len(children), *totals, digest)
        )
        return totals

    if turns_by_conv:
        visit(list(turns_by_conv), 0, None, "")
    return rows
