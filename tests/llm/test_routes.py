"""Test that routing rows through relays is equivalent to sending them directly to their receivers."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from notetriage.llm.routes import RelayRouter
from tests.test_kernels import deterministic_settings

MESSAGE_SCHEMA = pa.schema(
    {"to": pa.int32(), "numbers": pa.list_(pa.int64()), "note": pa.binary()}
)

payloads = st.tuples(
    st.none() | st.lists(st.integers(-9, 9), max_size=3),
    st.none() | st.binary(max_size=3),
)


def group_by_address(tables):
    combined = pa.concat_tables(tables)
    return {
        address: combined.filter(pc.field("address") == address)
        for address in combined["address"].unique().to_pylist()
    }


@deterministic_settings
@given(
    st.integers(1, 11),
    st.lists(st.tuples(st.integers(0, 10), st.integers(0, 10), payloads), min_size=1),
)
def test_every_row_is_delivered_exactly_once_and_unchanged(n_partitions, messages):
    router = RelayRouter(MESSAGE_SCHEMA, "to", n_partitions)
    rows = [
        (
            sender % n_partitions,
            dict(zip(MESSAGE_SCHEMA.names, (receiver % n_partitions, *payload))),
        )
        for sender, receiver, payload in messages
    ]
    sender_tables = (
        pa.Table.from_pylist(
            [row for sender, row in rows if sender == address], MESSAGE_SCHEMA
        )
        for address in range(n_partitions)
    )
    relay_tables = group_by_address(
        map(router.send, sender_tables, range(n_partitions))
    )
    receiver_tables = group_by_address(map(router.relay, relay_tables.values()))
    delivered = [
        (address, row)
        for address, table in receiver_tables.items()
        for row in router.receive(table).to_pylist()
    ]
    assert Counter(map(repr, delivered)) == Counter(
        repr((row["to"], row)) for _, row in rows
    )


def test_self_addressed_rows_use_distinct_relays():
    router = RelayRouter(MESSAGE_SCHEMA, "to", 30)
    assert (
        len(
            group_by_address(
                router.send(
                    pa.Table.from_pylist([{"to": address}], MESSAGE_SCHEMA), address
                )
                for address in range(30)
            )
        )
        == 30
    )
