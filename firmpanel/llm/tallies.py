"""Distributed aggregation of saturating counters, with the results returned to each block.

A block holds a small part of the corpus, so nearly all of its counters are zero and only the
non-zero ones are stored. Keys are range-partitioned across *shards*. Each shard sums its range
over all blocks and replies with one bit per counter: whether the sum has reached two.

Each sender has a bounded fan-out. When there are more shards than that, counters are first routed
to coarse key ranges, merged with those of other blocks and repartitioned, and replies follow the
reverse path. This limits skew: a key present in every block reaches each receiver once per sender.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from firmpanel.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
    flatten_bytes,
    mark_run_starts,
)
from firmpanel.llm.tables import repartition_round_robin

KEY_BITS = 62
MESSAGE_SCHEMA = "sender int, receiver int, n_keys long, counters binary, checks binary"
_REPLY_SCHEMA = "sender int, receiver int, n_keys long, saturated binary"


class SparseCounters(NamedTuple):
    """Non-zero counters as sorted ``keys``, with ``twice`` flagging counts of two or more.

    ``checks`` is a matrix holding the additional 64-bit words of each key, if there are any.
    """

    keys: np.ndarray
    checks: np.ndarray
    twice: np.ndarray


def sum_counters(
    keys: np.ndarray, checks: np.ndarray, twice: np.ndarray
) -> tuple[SparseCounters, np.ndarray]:
    """Sum unsorted counters by key, returning the totals and each input's index into them."""
    order = np.argsort(keys)
    is_run_start = mark_run_starts(keys[order])
    if checks.size and (mark_run_starts(*checks[order].T) & ~is_run_start).any():
        order = np.lexsort((*checks.T, keys))
        is_run_start = mark_run_starts(keys[order], *checks[order].T)
    inverse_idx = np.empty(len(order), np.int64)
    inverse_idx[order] = np.cumsum(is_run_start) - 1
    first_idx = order[is_run_start]
    has_duplicates = ~np.roll(is_run_start, -1)[is_run_start]
    return (
        SparseCounters(
            keys[first_idx], checks[first_idx], twice[first_idx] | has_duplicates
        ),
        inverse_idx,
    )


@dataclass(frozen=True)
class Routes:
    """Multi-level routing of the keys below ``n_keys`` to ``fan_out ** n_levels`` shards."""

    n_keys: int
    fan_out: int
    n_levels: int

    @classmethod
    def to(cls, n_shards: int, n_keys: int, max_fan_out: int) -> "Routes":
        """Build routes that reach at least ``n_shards`` shards in the fewest levels."""
        if max_fan_out < 2:
            raise ValueError("a sender needs at least two receivers")
        n_levels = next(n for n in count(1) if max_fan_out**n >= n_shards)
        return cls(
            n_keys, next(n for n in count(1) if n**n_levels >= n_shards), n_levels
        )

    def messages(
        self, counters: SparseCounters, sender: int, level: int = 1
    ) -> pa.Table:
        """Serialize ``counters`` as one row per receiver at ``level`` that owns any of the keys.

        Every level has as many receivers as there are shards, each with an equal load: one key
        range from one group of blocks. Each successive level splits ranges and merges groups.
        """
        n_ranges = self.fan_out**level
        n_groups = self.fan_out ** (self.n_levels - level)
        range_ids = counters.keys // (
            (self.n_keys // self.fan_out**self.n_levels + 1) * n_groups
        )
        group_id = sender // (n_ranges // self.fan_out) % n_groups
        range_starts = np.flatnonzero(mark_run_starts(range_ids))
        range_offsets = np.append(range_starts, len(range_ids))
        deltas = np.diff(counters.keys, prepend=0)
        deltas[range_starts] = counters.keys[range_starts]
        encoded, byte_offsets = _encode_varints(deltas << 1 | counters.twice)
        return pa.table(
            {
                "sender": np.full(len(range_starts), sender, np.int32),
                "receiver": (group_id * n_ranges + range_ids[range_starts]).astype(
                    np.int32
                ),
                "n_keys": np.diff(range_offsets),
                "counters": to_binary_array(encoded, byte_offsets[range_offsets]),
                "checks": to_binary_array(
                    counters.checks.ravel(), range_offsets * counters.checks.shape[1]
                ),
            }
        )

    def answers(self, messages_df: DataFrame, level: int = 1) -> DataFrame:
        """Return one row of saturation bits per message, partitioned by ``sender``."""

        def group_by_receiver() -> GroupedData:
            return repartition_round_robin(
                messages_df.toDF(*messages_df.columns), "receiver"
            ).groupBy("receiver")

        def forward_messages(inbox: pa.Table) -> pa.Table:
            return self.messages(
                merge_messages(inbox)[0], inbox["receiver"][0].as_py(), level + 1
            )

        def relay_replies(inbox: pa.Table, next_level_replies: pa.Table) -> pa.Table:
            return _pack_replies(
                inbox, saturated(next_level_replies)[merge_messages(inbox)[1]]
            )

        def compute_replies(inbox: pa.Table) -> pa.Table:
            totals, inverse_idx = merge_messages(inbox)
            return _pack_replies(inbox, totals.twice[inverse_idx])

        if level == self.n_levels:
            replies_df = group_by_receiver().applyInArrow(
                compute_replies, _REPLY_SCHEMA
            )
        else:
            next_level_df = self.answers(
                group_by_receiver().applyInArrow(forward_messages, MESSAGE_SCHEMA),
                level + 1,
            )
            replies_df = (
                group_by_receiver()
                .cogroup(next_level_df.groupBy("sender"))
                .applyInArrow(relay_replies, _REPLY_SCHEMA)
            )
        # End with a shuffle so Spark can reuse the replies without recomputing them.
        return repartition_round_robin(replies_df, "sender")


def merge_messages(messages: pa.Table) -> tuple[SparseCounters, np.ndarray]:
    """Decode one or more messages and aggregate their counters with :func:`sum_counters`."""
    key_counts = messages["n_keys"].to_numpy()
    values = _decode_varints(flatten_bytes(messages["counters"])[0])
    # The prefix sum may overflow, but its differences remain correct.
    prefix_sums = lengths_to_offsets(values >> 1)
    keys = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(key_counts)[:-1]], key_counts
    )
    check_words = flatten_bytes(messages["checks"])[0].view(np.uint64)
    return sum_counters(
        keys,
        check_words.reshape(len(keys), len(check_words) // len(keys)),
        values & 1 == 1,
    )


def saturated(replies: pa.Table) -> np.ndarray:
    """Unpack the replies to one sender into a mask of its counters that sum to two or more."""
    replies = replies.sort_by("receiver")
    packed, byte_offsets = flatten_bytes(replies["saturated"])
    _, bit_idx = expand_ranges(8 * byte_offsets[:-1], replies["n_keys"].to_numpy())
    return np.unpackbits(packed).view(bool)[bit_idx]


def _pack_replies(inbox: pa.Table, bits: np.ndarray) -> pa.Table:
    """Bit-pack the replies to all messages at once, aligning each to a byte boundary."""
    key_counts = inbox["n_keys"].to_numpy()
    padded = np.insert(
        bits, np.repeat(lengths_to_offsets(key_counts)[1:], -key_counts % 8), False
    )
    packed = to_binary_array(
        np.packbits(padded), lengths_to_offsets((key_counts + 7) // 8)
    )
    return inbox.select(["sender", "receiver", "n_keys"]).append_column(
        "saturated", packed
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of varints with seven data bits and a high continuation bit."""
    sizes = np.ones(len(values), np.int8)
    for size in range(1, math.ceil(int(values.max(initial=0)).bit_length() / 7)):
        sizes += values >= 1 << 7 * size
    offsets = lengths_to_offsets(sizes)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return encoded, offsets


def _decode_varints(encoded: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(encoded < 128)
    values = encoded[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, sizes.max()):
        pending_idx = np.flatnonzero(sizes > offset_from_end)
        values[pending_idx] = (
            values[pending_idx] << 7
            | encoded[ends[pending_idx] - offset_from_end] & 127
        )
    return values
