"""Test the prefix trie against a recursive reference implementation. All chat turns are synthetic."""

import random

import pytest

from notetriage.errors import ConfigurationError
from notetriage.llm import prefix_trie
from notetriage.llm.prefix_trie import PrefixTrie, number_turns
from tests.llm.brute_force import bag, conversations, build_trie_nodes

TURN_SCHEMA = "conv_id long, turn long, role string, text string, depth int, path int, count int, place int"


@pytest.fixture(scope="module")
def turns():
    """Return turns with branches at every depth, one conversation with a third of the rows, and one heavily duplicated."""
    rng = random.Random(2)
    base_chat = [("user", f"step {n}") for n in range(130)]
    chats = [base_chat, *[base_chat[:2]] * 50]
    for prefix_length in (0, 0, 1, 3, 4, 7, 8, 8, 9, 16, 17, 27):
        chats.append(
            base_chat[:prefix_length]
            + [
                ("user", rng.choice(["ja", "né🙂"]))
                for _ in range(rng.randint(not prefix_length, 3))
            ]
        )
    rows = [
        (7 * n - 30, 2 * turn_index, *turn)
        for n, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    rows += [
        (1000, None, None, None),
        (1000, 0, "user", "x" * 100_000),
        (1001, 3, "", ""),
        (1001, 4, "user", "x"),
    ]
    rows += [
        (1002, 1, "user", "b"),
        (1002, 1, "user", "a"),
        (1002, 1, "assistant", "c"),
        *[(1002, 2, "user", "d")] * 3,
    ]
    rows += [
        (1003, 0, "assistant", "c"),
        (1004, 0, "assistan", "tc"),
        (None, 0, *base_chat[0]),
        (None, 1, "user", "own"),
    ]
    return [(*row, 0, 0, 0, 0) for row in rng.sample(rows, len(rows))]


@pytest.fixture(scope="module")
def numbered(frame, turns):
    return number_turns(frame(turns, TURN_SCHEMA).coalesce(2))


@pytest.mark.parametrize(("band_height", "n_levels"), [(4, 4), (8, 3), (200, 1)])
def test_any_band_height_builds_same_trie_with_one_rollup_per_level(
    numbered, turns, band_height, n_levels, monkeypatch
):
    calls = []
    original_subtree_totals = prefix_trie._subtree_totals
    monkeypatch.setattr(
        prefix_trie,
        "_subtree_totals",
        lambda *args: calls.append(1) or original_subtree_totals(*args),
    )
    assert bag(PrefixTrie.of(numbered, band_height).report()) == bag(
        build_trie_nodes(conversations(turns))
    )
    assert len(calls) == n_levels


def test_parent_ids_link_each_end_node_to_root(numbered, turns):
    trie = PrefixTrie.of(numbered, 64)
    parents = {
        bytes(row.node): row.parent and bytes(row.parent)
        for row in trie.nodes.collect()
    }

    def get_depth(node):
        return 0 if parents[node] is None else 1 + get_depth(parents[node])

    depths = {row.conv_id: get_depth(bytes(row.node)) for row in trie.ends.collect()}
    assert depths == {
        conv_id: len(chat) for conv_id, chat in conversations(turns).items()
    }


def test_conversations_without_turns_end_at_root(frame):
    schema = "conv_id long, depth long, n_turns long, digest binary, n_chars long"
    empty_conversations_df = frame(
        [(conv_id, 0, 0, None, 0) for conv_id in (10, 9)], schema
    )
    assert bag(PrefixTrie.of(empty_conversations_df).report()) == bag(
        build_trie_nodes({9: [], 10: []})
    )


def test_handles_empty_input_and_rejects_too_small_band_height(frame):
    empty_df = number_turns(frame([], TURN_SCHEMA))
    assert PrefixTrie.of(empty_df).report().collect() == []
    with pytest.raises(ConfigurationError):
        PrefixTrie.of(empty_df, band_height=1)
