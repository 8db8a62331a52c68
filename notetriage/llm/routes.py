"""Direct and two-stage routing for all-to-all shuffles between numbered senders and receivers.

If each of n senders splits a bounded amount of data across n receivers, a direct shuffle moves n^2 rows
that shrink as n grows, until they are mostly overhead. Relay routing arranges the addresses in a square
grid. A sender packs one payload per grid row, and a relay repacks its input into one payload per receiver
in that row. The data is shuffled twice, but no task writes more than about sqrt(n) payloads.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from notetriage.llm import ragged

_ENVELOPE_SCHEMA = pa.schema({"address": pa.int32(), "parcel": pa.binary()})


@dataclass(frozen=True)
class DirectRouter:
    """Routes rows of ``schema`` in a single shuffle, keyed on the column named by ``receiver``."""

    schema: pa.Schema
    receiver: str

    @property
    def sent_as(self) -> StructType:
        return from_arrow_schema(self.schema)

    def send(self, rows: pa.Table, sender: int) -> pa.Table:
        return rows

    def deliver(self, messages_df: DataFrame) -> GroupedData:
        return messages_df.groupBy(self.receiver)

    def receive(self, messages: pa.Table) -> pa.Table:
        return messages


@dataclass(frozen=True)
class RelayRouter:
    """Routes rows to the same receivers as ``DirectRouter``, through relays. Addresses are zero-based."""

    schema: pa.Schema
    receiver: str
    n_addresses: int

    @property
    def sent_as(self) -> StructType:
        return from_arrow_schema(_ENVELOPE_SCHEMA)

    def send(self, rows: pa.Table, sender: int) -> pa.Table:
        """Pack rows by relay (sender's grid column, receiver's grid row), so self-addressed rows cause no skew."""
        grid_width = math.isqrt(self.n_addresses - 1) + 1
        return _pack_by_address(
            rows,
            rows[self.receiver].to_numpy() // grid_width * grid_width
            + sender % grid_width,
        )

    def relay(self, messages: pa.Table) -> pa.Table:
        rows = self.receive(messages)
        return _pack_by_address(rows, rows[self.receiver].to_numpy())

    def deliver(self, messages_df: DataFrame) -> GroupedData:
        return (
            messages_df.groupBy("address")
            .applyInArrow(lambda rows: self.relay(rows), self.sent_as)
            .groupBy("address")
        )

    def receive(self, messages: pa.Table) -> pa.Table:
        buffers = (
            pa.py_buffer(zlib.decompress(payload))
            for payload in messages["parcel"].to_pylist()
        )
        return pa.Table.from_batches(
            [pa.ipc.read_record_batch(buffer, self.schema) for buffer in buffers],
            self.schema,
        )


def _pack_by_address(rows: pa.Table, addresses: np.ndarray) -> pa.Table:
    if not rows.num_rows:
        return _ENVELOPE_SCHEMA.empty_table()
    order, distinct_addresses, offsets = ragged.group_by_key(addresses)
    (sorted_batch,) = rows.take(order).combine_chunks().to_batches()
    payloads = [
        zlib.compress(sorted_batch[start:end].serialize(), 1)
        for start, end in pairwise(offsets)
    ]
    return pa.table([distinct_addresses, payloads], schema=_ENVELOPE_SCHEMA)
