"""Render conversations for training, after a minimum-cost repair of their role sequence.

A valid conversation is an optional system message followed by alternating user and assistant messages,
ending with the assistant. A turn can be *merged* into the previous message or *relabelled*, and empty
messages can be *inserted*. No text is ever dropped. Dynamic programming (Viterbi) over the state machine
of valid roles finds the minimum-cost repair. Only the roles are sent to Python; the texts stay in the JVM.

In the Python code, a *step* is a matrix of state-to-state transition costs. A conversation's steps are
indexes into a stack of these matrices, and all conversations in a batch are processed in lockstep.
"""

from __future__ import annotations

import argparse
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.llm import ragged
from notetriage.llm.corpus import text_or_empty
from notetriage.operators.ordering import with_position
from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.scratch import ScratchTable

# A state is the role of the last message. State 0 is the start state, and role 0 is an unknown role.
ROLES = (None, "system", "user", "assistant")
START = UNKNOWN = 0
SYSTEM, USER, ASSISTANT = 1, 2, 3
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# Names used for the three roles in public chat datasets.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
}

_NUM_STATES = len(ROLES)
_END_OF_CONVERSATION = -1
_MAX_BROADCAST_CONVERSATIONS = 1_000_000


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML and report the repairs made to its role sequence."""
    conversations = spark.read.parquet(f"{data_dir}/conversations.parquet")
    rendered = ChatFormatter().render(conversations)
    return rendered.withColumn("roles", F.array_join("roles", ","))


@dataclass(frozen=True)
class RepairCosts:
    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 4.0
    # Cost of assigning a role to a turn whose role is null or unknown.
    assign: float = 0.5


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering messages. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    # Separator between merged turns.
    joint: str = "\n\n"
    # Escaped in message text with a zero-width space after the first character, to prevent turn injection.
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


class _Transition(NamedTuple):
    """The minimum-cost transition between two states that consumes one turn or ends the conversation."""

    cost: float
    # Roles of the messages that this transition opens.
    opened: tuple[int, ...] = ()
    merged: int = 0
    relabelled: int = 0
    inserted: int = 0


@dataclass(frozen=True)
class ChatFormatter:
    costs: RepairCosts = RepairCosts()
    template: ChatTemplate = ChatTemplate()
    part_turns: int = 2000

    def render(self, turns: DataFrame) -> DataFrame:
        """Render ``(conv_id, turn, role, text)`` rows into one row per conversation.

        Returns ``conv_id, text, roles, n_turns, n_merged, n_relabelled, n_inserted, cost``. A
        conversation with more than ``part_turns`` turns is sorted, repaired and rendered in parts
        across multiple tasks, and only the rendered parts are combined. The result does not depend on
        ``part_turns``. Like any value in Spark, a rendered conversation must stay under 2 GB.

        Turns are ordered by ``turn`` with nulls last, and ties are broken by role and text. A null
        text is treated as empty and a null role as unknown. Rows with a null ``conv_id`` form one
        conversation. Duplicate rows count as separate turns. Other columns are ignored, and empty
        input gives an empty result.
        """
        keyed = turns.select(
            F.struct("conv_id").alias("conversation"), self._turn().alias("turn")
        )
        turn_counts = keyed.groupBy("conversation").count()
        long_convs = ScratchTable(
            turn_counts.filter(F.col("count") > self.part_turns).drop("count"),
            found=F.count("*"),
        )
        long_keys = (
            F.broadcast(long_convs.rows)
            if long_convs.totals["found"] <= _MAX_BROADCAST_CONVERSATIONS
            else long_convs.rows
        )
        short_convs = keyed.join(long_keys, "conversation", "left_anti").withColumn(
            "part", F.lit(0).cast("long")
        )
        parts = _collect_turns(short_convs).withColumns(
            {"entry": F.lit(START), "exit": F.lit(_END_OF_CONVERSATION)}
        )
        rendered = self._write_out(parts).drop("part")
        if long_convs.totals["found"]:
            long_parts = self._split(keyed.join(long_keys, "conversation", "left_semi"))
            rendered = rendered.unionByName(
                _assemble_conversations(self._write_out(long_parts))
            )
        return rendered

    def _turn(self) -> Column:
        role_name = F.lower(F.trim(F.col("role").cast("string")))
        role = F.lit(UNKNOWN)
        for code, aliases in ROLE_ALIASES.items():
            role = F.when(role_name.isin(*aliases), code).otherwise(role)
        text = text_or_empty()
        for marker in self.template.markers:
            text = F.replace(
                text, F.lit(marker), F.lit(f"{marker[0]}\u200b{marker[1:]}")
            )
        return F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            role.alias("role"),
            text.alias("text"),
        )

    def _split(self, turns: DataFrame) -> DataFrame:
        """Split long conversations into parts, each with its entry and exit state on the minimum-cost path."""
        matrices, end_costs = self._cost_tables()

        @F.arrow_udf("array<double>")
        def compose_costs_udf(roles: pa.Array) -> pa.Array:
            return compose_cost_matrices(matrices, roles)

        @F.arrow_udf("array<int>")
        def boundary_states_udf(parts: pa.Array) -> pa.Array:
            return find_paths_across_parts(parts, START, end_costs)

        indexed = with_position(turns, ["turn"], by=["conversation"])
        indexed = indexed.withColumn(
            "part", F.floor(F.col("position") / self.part_turns)
        )
        roles_only = _collect_turns(
            indexed.withColumn("turn", F.struct("position", "turn.role"))
        )
        ordered_costs = F.sort_array(F.collect_list(F.struct("part", "through")))[
            "through"
        ]
        part_costs = roles_only.withColumn("through", compose_costs_udf("turns.role"))
        paths = (
            part_costs.groupBy("conversation")
            .agg(ordered_costs.alias("parts"))
            .withColumn("borders", boundary_states_udf("parts"))
        )
        inner_states = F.slice("borders", 1, F.size("borders") - 1)
        entry_states = F.array_prepend(inner_states, START)
        exit_states = F.array_append(inner_states, _END_OF_CONVERSATION)
        state_pairs = F.arrays_zip(
            entry_states.alias("entry"), exit_states.alias("exit")
        )
        boundaries = paths.select(
            "conversation", F.posexplode(state_pairs).alias("part", "ends")
        )
        return _collect_turns(indexed).join(
            boundaries.select("conversation", "part", "ends.*"),
            ["conversation", "part"],
        )

    def _states(self) -> Column:
        matrices, end_costs = self._cost_tables()
        # Row s holds the terminal costs that force exit state s. The last row applies when no state is required.
        exit_costs = np.vstack(
            [np.where(np.eye(_NUM_STATES, dtype=bool), 0.0, np.inf), end_costs]
        )

        @F.arrow_udf("array<int>")
        def decode_states_udf(
            roles: pa.Array, entry_states: pa.Array, exit_states: pa.Array
        ) -> pa.Array:
            return find_min_cost_paths(
                matrices,
                roles,
                entry_states.to_numpy(),
                exit_costs[exit_states.to_numpy()],
            )

        return decode_states_udf("turns.role", "entry", "exit")

    def _write_out(self, parts: DataFrame) -> DataFrame:
        transitions = self._move_table(
            [
                (state, self._move(state, *rest))
                for state, *rest in _enumerate_transitions()
            ]
        )
        end_transitions = self._move_table(
            [(state, self._ending(state)) for state in range(_NUM_STATES)]
        )
        states = F.col("states")

        def build_step(turn: Column, index: Column) -> Column:
            prev_state = F.coalesce(F.get(states, index - 1), "entry")
            transition = transitions[
                (prev_state * _NUM_STATES + turn.role) * _NUM_STATES + states[index]
            ]
            return F.struct(transition.alias("move"), turn.text.alias("text"))

        end_step = F.struct(
            end_transitions[F.element_at(states, -1)].alias("move"),
            F.lit(self.template.closing).alias("text"),
        )
        steps = F.concat(
            F.transform("turns", build_step),
            F.array_repeat(
                end_step, (F.col("exit") == _END_OF_CONVERSATION).cast("int")
            ),
        )

        def sum_field(field: str, data_type: str) -> Column:
            return F.aggregate(
                "steps",
                F.lit(0).cast(data_type),
                lambda acc, step: acc + step.move[field],
            )

        return (
            parts.withColumn("states", self._states())
            .withColumn("steps", steps)
            .select(
                "conversation.conv_id",
                "part",
                F.array_join(
                    F.transform(
                        "steps", lambda step: F.concat(step.move.lead, step.text)
                    ),
                    "",
                ).alias("text"),
                F.flatten(F.transform("steps", lambda step: step.move.opened)).alias(
                    "roles"
                ),
                F.size("turns").cast("long").alias("n_turns"),
                *(
                    sum_field(field, "long").alias(f"n_{field}")
                    for field in ("merged", "relabelled", "inserted")
                ),
                sum_field("cost", "double").alias("cost"),
            )
        )

    def _move_table(self, transitions: list[tuple[int, _Transition]]) -> Column:
        """Build an array literal of transitions, each with the prefix (``lead``) rendered before its turn's text."""
        rows = []
        for state, transition in transitions:
            openings = [
                self.template.opening.format(role=ROLES[role])
                for role in transition.opened
            ]
            prefix = self.template.closing.join(
                openings if state == START else ["", *openings]
            )
            role_names = [ROLES[role] for role in transition.opened]
            fields = {
                "lead": self.template.joint if transition.merged else prefix,
                "opened": role_names,
            }
            rows.append(
                transition._asdict() | fields if math.isfinite(transition.cost) else {}
            )
        schema = "cost double, opened array<string>, merged int, relabelled int, inserted int, lead string"
        return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")

    def _cost_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a transition cost matrix for each input role, and the cost of ending in each state."""
        costs = np.reshape(
            [self._move(*transition).cost for transition in _enumerate_transitions()],
            (_NUM_STATES,) * 3,
        )
        return costs.transpose(1, 0, 2), np.array(
            [self._ending(state).cost for state in range(_NUM_STATES)]
        )

    def _move(self, state: int, role: int, target: int) -> _Transition:
        relabelled = int(role != target)
        label_cost = relabelled * (
            self.costs.assign if role == UNKNOWN else self.costs.relabel
        )
        candidates = [_Transition(math.inf)]
        if state == target != START:
            candidates.append(
                _Transition(
                    label_cost + self.costs.merge, merged=1, relabelled=relabelled
                )
            )
        if path := _shortest_path(state, target):
            inserted = len(path) - 1
            candidates.append(
                _Transition(
                    label_cost + inserted * self.costs.insert,
                    path,
                    0,
                    relabelled,
                    inserted,
                )
            )
        return min(candidates)

    def _ending(self, state: int) -> _Transition:
        path = () if state == ASSISTANT else _shortest_path(state, ASSISTANT)
        return _Transition(len(path) * self.costs.insert, path, inserted=len(path))


def _enumerate_transitions() -> list[tuple[int, int, int]]:
    return list(product(range(_NUM_STATES), repeat=3))


def _shortest_path(state: int, target: int) -> tuple[int, ...]:
    """Return the shortest non-empty role sequence from ``state`` to ``target``, or ``()`` if it is unreachable."""
    paths = [(role,) for role in ALLOWED_TRANSITIONS[state]]
    for path in paths:
        if path[-1] == target:
            return path
        paths.extend(
            (*path, role) for role in ALLOWED_TRANSITIONS[path[-1]] if role not in path
        )
    return ()


def _collect_turns(turns: DataFrame) -> DataFrame:
    return turns.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )


def _assemble_conversations(parts: DataFrame) -> DataFrame:
    sum_cols = ("n_turns", "n_merged", "n_relabelled", "n_inserted", "cost")
    ordered_parts = F.sort_array(
        F.collect_list(F.struct("part", "text", "roles"))
    ).alias("parts")
    conversations = parts.groupBy("conv_id").agg(
        ordered_parts, *(F.sum(name).alias(name) for name in sum_cols)
    )
    text = F.array_join("parts.text", "")
    roles = F.flatten("parts.roles")
    return conversations.select(
        "conv_id", text.alias("text"), roles.alias("roles"), *sum_cols
    )


def compose_cost_matrices(matrices: np.ndarray, sequences: pa.Array) -> pa.Array:
    """Return the min-plus product of each sequence's cost matrices, flattened to a list."""
    steps, lengths = ragged.flat_items(sequences)
    n_states = matrices.shape[1]
    costs = np.tile(
        np.where(np.eye(n_states, dtype=bool), 0.0, np.inf), (len(lengths), 1, 1)
    )
    for rows, positions in _iter_time_steps(lengths):
        costs[rows] = (costs[rows, :, :, None] + matrices[steps[positions], None]).min(
            axis=2
        )
    return ragged.to_list_array(
        costs.ravel(), np.arange(len(lengths) + 1) * n_states * n_states
    )


def find_min_cost_paths(
    matrices: np.ndarray,
    sequences: pa.Array,
    entry_states: np.ndarray,
    exit_costs: np.ndarray,
) -> pa.Array:
    """Return the state after each step on each sequence's minimum-cost path (Viterbi decoding).

    Paths start in ``entry_states``, and ``exit_costs`` is the cost of ending in each state. Ties are
    broken in favour of the lower state, from the last step backwards.
    """
    steps, lengths = ragged.flat_items(sequences)
    n_states = matrices.shape[1]
    costs = np.where(np.arange(n_states) == entry_states[:, None], 0.0, np.inf)
    backpointers = np.empty((len(steps), n_states), np.int8)
    time_steps = list(_iter_time_steps(lengths))
    for rows, positions in time_steps:
        candidate_costs = costs[rows, :, None] + matrices[steps[positions]]
        backpointers[positions], costs[rows] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)

    path = np.empty(len(steps), np.int32)
    state = (costs + exit_costs).argmin(axis=1)
    for rows, positions in reversed(time_steps):
        path[positions] = state[rows]
        state[rows] = backpointers[positions, state[rows]]
    return ragged.to_list_array(path, ragged.lengths_to_offsets(lengths))


def find_paths_across_parts(
    parts: pa.Array, entry_state: int, exit_costs: np.ndarray
) -> pa.Array:
    """Run ``find_min_cost_paths`` on sequences of per-part matrices from ``compose_cost_matrices``."""
    lengths = parts.value_lengths().to_numpy()
    matrices = np.asarray(parts.flatten().flatten()).reshape(
        -1, len(exit_costs), len(exit_costs)
    )
    sequences = ragged.to_list_array(
        np.arange(len(matrices)), ragged.lengths_to_offsets(lengths)
    )
    return find_min_cost_paths(
        matrices, sequences, np.full(len(lengths), entry_state), exit_costs
    )


def _iter_time_steps(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each time step, yield the sequences still active and their positions in the flattened array."""
    rows = np.arange(len(lengths))
    offsets = ragged.lengths_to_offsets(lengths)
    for step in range(lengths.max(initial=0)):
        rows = rows[lengths[rows] > step]
        yield rows, offsets[rows] + step


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Repair the roles of conversations and render them as ChatML."
    )
    parser.add_argument(
        "conversations", help="Parquet table with conv_id, turn, role and text"
    )
    parser.add_argument("output", help="new folder for the rendered conversations")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("chat").config(map=SESSION_DEFAULTS).getOrCreate()
    )
    turns = spark.read.parquet(args.conversations)
    ChatFormatter().render(turns).write.parquet(args.output)


if __name__ == "__main__":
    main()
