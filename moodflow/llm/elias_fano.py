"""Ascending whole numbers in little more than the bits that tell them apart, with direct access and search.

The low bits of the numbers lie packed side by side.  The high parts are a row
of bits: a one for each number, and a zero after the last number of each high
part.  So the k-th one or zero says where a number or a high part lies.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


# Values whose low bits are packed in one go, a multiple of 8.
PACKED = 1 << 16


class EliasFano(NamedTuple):
    low: np.ndarray  # packed low bits, as bytes
    high: np.ndarray  # the row of ones and zeros, in 64-bit words
    ones: np.ndarray  # ones before each word of high
    width: np.ndarray  # the number of low bits, in an array of one


def pack(values: np.ndarray) -> EliasFano:
    """Store ascending values (equal ones may follow each other)."""
    values = values.astype(np.uint64)
    n, top = len(values), int(values[-1]) + 1 if len(values) else 1
    width = max((top // max(n, 1)).bit_length() - 1, 0)
    low = [np.zeros(0, np.uint8)]
    for i in range(0, n, PACKED):
        bits = np.unpackbits(values[i : i + PACKED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        low.append(np.packbits(bits[:, :width].reshape(-1), bitorder="little"))
    low = np.concatenate(low)
    high = np.zeros((n + (top >> width) + 2 + 63) // 64 * 64, bool)
    high[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = True
    words = np.packbits(high, bitorder="little").view(np.uint64)
    counts = np.bitwise_count(words).astype(np.int64)
    return EliasFano(np.r_[low, np.zeros(8, np.uint8)], words, np.r_[0, np.cumsum(counts)].astype(np.int64), np.array([width]))


def _select(words: np.ndarray, before: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The place of the k-th set bit, given the set bits before each word and a function's view of the words."""
    word = np.searchsorted(before, k, "right") - 1
    rest = (k - before[word]).astype(np.int64)
    bits = words[word]
    place = word * 64
    for half in (32, 16, 8, 4, 2, 1):
        lower = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
        above = rest >= lower
        rest -= np.where(above, lower, 0)
        bits = np.where(above, bits >> np.uint64(half), bits)
        place += np.where(above, half, 0)
    return place


def _low(numbers: EliasFano, i: np.ndarray) -> np.ndarray:
    width = int(numbers.width[0])
    at = i * width
    eight = np.ndarray((len(numbers.low) - 7,), "<u8", numbers.low, 0, (1,))
    return ((eight[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.int64)


def get(numbers: EliasFano, i: np.ndarray) -> np.ndarray:
    """The i-th numbers."""
    return ((_select(numbers.high, numbers.ones, i) - i) << int(numbers.width[0])) + _low(numbers, i)


def find(numbers: EliasFano, x: np.ndarray) -> np.ndarray:
    """Where each x stands, or -1."""
    width = int(numbers.width[0])
    zeros = np.arange(len(numbers.ones)) * 64 - numbers.ones
    high = x >> width
    inside = high < zeros[-1] - 1
    high = np.where(inside, high, 0)
    flipped = ~numbers.high
    ends = _select(flipped, zeros, high)
    start = np.where(high > 0, _select(flipped, zeros, np.maximum(high - 1, 0)) - high + 1, 0)
    stop = ends - high
    last = stop.copy()
    low = x & ((1 << width) - 1)
    while (open_ := start < stop).any():
        middle = (start + stop) >> 1
        less = _low(numbers, np.where(open_, middle, 0)) < low
        start = np.where(open_ & less, middle + 1, start)
        stop = np.where(open_ & ~less, middle, stop)
    hit = inside & (start < last)
    return np.where(hit & (_low(numbers, np.where(hit, start, 0)) == low), start, -1)
