"""Numbers sent through a shuffle as packed arrays: one row for each part of the key domain and task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PACKET = "part long, keys binary, vals binary"


def deal(keys: np.ndarray, values: np.ndarray, parts: int) -> pa.RecordBatch:
    """Pairs of unsigned keys and signed 64-bit values, dealt over ``parts`` by key."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    present, starts = np.unique(part[order], return_index=True)
    ends = np.r_[starts[1:], len(order)]
    keys, values = keys[order], values[order]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(present, pa.int64()),
            pa.array([keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        ],
        ["part", "keys", "vals"],
    )


def opened(packets: pa.Table, value: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a part in ascending order, and their values."""
    keys = np.frombuffer(b"".join(packets.column("keys").to_pylist()), np.uint64)
    values = np.frombuffer(b"".join(packets.column("vals").to_pylist()), value)
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


def summed(packets: pa.Table) -> pa.Table:
    """(key, n): the sum of each key's values."""
    keys, values = opened(packets, np.int32)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    sums = np.add.reduceat(values.astype(np.int64), starts) if len(keys) else values.astype(np.int64)
    return pa.table({"key": keys[starts].view(np.int64), "n": sums})
