"""Test chat role repair against an exhaustive search. All chat turns are synthetic."""

import random
import re
from functools import cache
from itertools import product

import pytest

from notetriage.llm.chat import (
    ChatFormatter,
    ChatTemplate,
    RepairCosts,
    formatted_chats,
)
from tests.llm.brute_force import bag

TURN_SCHEMA = "conv_id long, turn long, role string, text string, part int, states int"
OBSERVED_ROLES = ("system", "user", "assistant", None)
MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def compute_min_alignment_cost(roles, costs=RepairCosts()):
    """Return the minimum cost of aligning the turns with any valid role sequence."""

    @cache
    def min_cost(turns, messages):
        if not messages:
            return float("inf") if turns else 0
        role_costs = [
            0 if role == messages[0] else costs.relabel if role else costs.assign
            for role in turns
        ]
        prefix_lengths = range(1, len(turns) + 1)
        match_costs = (
            sum(role_costs[:n])
            + (n - 1) * costs.merge
            + min_cost(turns[n:], messages[1:])
            for n in prefix_lengths
        )
        return min([costs.insert + min_cost(turns, messages[1:]), *match_costs])

    valid_sequences = (
        prefix + ("user", "assistant") * n
        for prefix in ((), ("system",))
        for n in range(1, len(roles) + 1)
    )
    return min(min_cost(roles, messages) for messages in valid_sequences)


def make_turn_rows(conversations):
    rows = [
        (n, turn, role, f"t{turn}", 0, 0)
        for n, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]
    return random.Random(1).sample(rows, len(rows))


def assert_min_cost_repair(roles, row):
    messages = MESSAGE_PATTERN.findall(row.text)
    assert MESSAGE_PATTERN.sub("", row.text) == ""
    assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in messages))
    assert [role for role, _ in messages] == row.roles
    assert " ".join(content for _, content in messages).split() == [
        f"t{turn}" for turn in range(len(roles))
    ]
    assert row.n_turns + row.n_inserted - row.n_merged == len(messages)
    assert row.cost == compute_min_alignment_cost(roles)


def test_repair_cost_is_minimal_for_all_short_conversations(frame):
    conversations = [
        roles for n in range(1, 5) for roles in product(OBSERVED_ROLES, repeat=n)
    ]
    actual = (
        ChatFormatter()
        .render(frame(make_turn_rows(conversations), TURN_SCHEMA).coalesce(2))
        .collect()
    )
    assert sorted(row.conv_id for row in actual) == list(range(len(conversations)))
    for row in actual:
        assert_min_cost_repair(conversations[row.conv_id], row)


def test_splitting_long_conversations_does_not_change_repair(frame):
    rng = random.Random(6)
    conversations = [
        tuple(rng.choices(OBSERVED_ROLES, k=n)) for n in (2, 3, 4, 9, 16, 20)
    ] + [(None,) * 11]
    turns_df = frame(make_turn_rows(conversations), TURN_SCHEMA)
    actual = ChatFormatter(part_turns=3).render(turns_df).collect()
    assert (
        bag(actual)
        == bag(ChatFormatter().render(turns_df))
        == bag(ChatFormatter(part_turns=7).render(turns_df))
    )
    assert sorted(row.conv_id for row in actual) == list(range(len(conversations)))
    for row in actual:
        assert_min_cost_repair(conversations[row.conv_id], row)


def test_report_has_one_row_per_conversation_regardless_of_length(spark, corpus_dir):
    conversations = [("user", "assistant") * n for n in (1, 1000, 1001, 5000)]
    columns = dict(
        zip(["conv_id", "turn", "role", "text"], zip(*make_turn_rows(conversations)))
    )

    def render_chatml(roles):
        return "".join(
            f"<|im_start|>{role}\nt{turn}<|im_end|>\n"
            for turn, role in enumerate(roles)
        )

    expected = [
        (n, render_chatml(roles), ",".join(roles), len(roles), 0, 0, 0, 0)
        for n, roles in enumerate(conversations)
    ]
    assert bag(formatted_chats(spark, corpus_dir(conversations=columns))) == bag(
        expected
    )


def test_renders_edge_case_turns(frame):
    long_text = "word " * 50_000
    turns = [
        *[(1, 0, " Human ", "Hi")] * 2,
        (1, 1, "GPT", None),
        *(
            (2, 5, role, text)
            for role, text in (("assistant", "c"), ("user", "b"), ("user", "a"))
        ),
        (None, None, None, "last"),
        (None, 9, "tool", long_text),
        (3, 0, "assistant", "x[/]y"),
    ]
    formatter = ChatFormatter(
        template=ChatTemplate("[{role}]", "[/]", "+", markers=("[/]",))
    )
    result_df = formatter.render(
        frame([(*turn, 0, 0) for turn in turns], TURN_SCHEMA)
    ).select("conv_id", "text")
    assert dict(result_df.collect()) == {
        1: "[user]Hi+Hi[/][assistant][/]",
        2: "[user]a+b[/][assistant]c[/]",
        None: f"[user]{long_text}[/][assistant]last[/]",
        3: "[user][/][assistant]x[\u200b/]y[/]",
    }


@pytest.mark.parametrize(
    ("costs", "repair"),
    [(RepairCosts(), (1, 0, 1)), (RepairCosts(relabel=1.0), (0, 1, 0))],
)
def test_costs_determine_repair_operations(frame, costs, repair):
    result_df = ChatFormatter(costs).render(
        frame(make_turn_rows([("user", "user")]), TURN_SCHEMA)
    )
    assert result_df.select("n_merged", "n_relabelled", "n_inserted").collect() == [
        repair
    ]


def test_handles_empty_input(frame):
    assert ChatFormatter().render(frame([], TURN_SCHEMA)).collect() == []
