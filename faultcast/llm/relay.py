"""A multi-hop all-to-all exchange between numbered groups that scales to any group count.

If each of ``n`` groups sent a row to every other, the shuffle would have ``n * n`` tiny rows.
Instead, messages are batched into bundles (the ``parcel`` column) and routed over as many hops as
needed to bound the number of bundles per group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from faultcast.llm.arrays import is_run_start

BUNDLE_SCHEMA = "sender long, receiver long, parcel binary"


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages among ``n_groups``. Each sends or receives at most ``fan_out`` bundles."""

    n_groups: int
    fan_out: int = 512

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    def posted(self, messages: pa.Table, sender: int, address: str) -> pa.Table:
        """Bundle a group's messages into ``BUNDLE_SCHEMA`` rows for the first hop.

        ``address`` names the column that holds each message's destination group.
        """
        return _bundle_messages(messages, sender, address, self._spans[0])

    def delivered(self, parcels: DataFrame, address: str) -> GroupedData:
        """Route bundles to their destinations and group them by ``receiver``.

        Each hop merges bundles from more senders and narrows their range of destinations.
        """
        for prev_span, span in zip(self._spans, self._spans[1:]):
            merged = parcels.withColumn(
                "sender", F.expr(f"sender div {prev_span // span}")
            )
            parcels = _forwarded(merged, address, span)
        return parcels.groupBy("receiver")

    @property
    def _spans(self) -> list[int]:
        """The number of consecutive destination groups that a bundle covers at each hop."""
        n_hops = next(n for n in count(1) if self.fan_out**n >= self.n_groups)
        base = min(math.ceil(self.n_groups ** (1 / n_hops)), self.fan_out)
        return [base**hop for hop in reversed(range(n_hops))]


def opened(parcels: pa.Table) -> pa.Table:
    """Deserialize bundles into a single table of messages."""
    streams = (pa.ipc.open_stream(payload) for payload in parcels["parcel"].to_pylist())
    return pa.concat_tables(stream.read_all() for stream in streams)


def _forwarded(parcels: DataFrame, address: str, span: int) -> DataFrame:
    def rebundle(bundles: pa.Table) -> pa.Table:
        return _bundle_messages(
            opened(bundles), bundles["sender"][0].as_py(), address, span
        )

    return parcels.groupBy("sender", "receiver").applyInArrow(rebundle, BUNDLE_SCHEMA)


def _bundle_messages(
    messages: pa.Table, sender: int, address: str, span: int
) -> pa.Table:
    messages = messages.sort_by(address).combine_chunks()
    receivers = messages[address].to_numpy() // span
    starts = np.flatnonzero(is_run_start(receivers))
    bundles = []
    for start, end in zip(starts, [*starts[1:], len(receivers)]):
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), messages.schema
        ) as stream:
            stream.write_table(messages.take(np.arange(start, end)))
        bundles.append(sink.getvalue().to_pybytes())
    senders = np.full(len(starts), sender)
    payloads = pa.array(bundles, pa.binary())
    return pa.table(
        {"sender": senders, "receiver": receivers[starts], "parcel": payloads}
    )
