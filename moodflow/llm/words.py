"""Words of many texts at once, as numpy arrays over an Arrow string column.

A column's texts lie one after another in one byte buffer.  Words are found and
hashed over that whole buffer, so no Python object is made per word.  Null texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts handled in one go hold about this many bytes; a longer text stands alone.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)

# True for the bytes that end a word.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_FIRST_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """``text`` holds the bytes, lower-cased by default; word i is text[start[i]:end[i]]; row r has words first[r]:first[r + 1]."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; the last offset is the end."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``size`` bytes."""
    if not batch.num_rows:
        return
    _, offsets = byte_view(batch.column(text))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto


def find_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, letters: np.ndarray = LOWER) -> Words:
    """Maximal runs of bytes that are no separators; ``letters`` says which byte takes the place of each."""
    raw, offsets = byte_view(column)
    text = letters[raw]
    inside = ~separators[text]
    after = np.zeros(len(text) + 1, bool)
    after[1:] = inside
    after[offsets] = False  # a word never runs on into the next text
    start = np.flatnonzero(inside & ~after[:-1])
    before = np.zeros(len(text) + 1, bool)
    before[:-1] = inside
    before[offsets] = False
    end = np.flatnonzero(inside & ~before[1:]) + 1
    return Words(text, start, end, np.searchsorted(start, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    padded = np.zeros(len(words.text) + 8, np.uint8)
    padded[: len(words.text)] = words.text
    eight = np.ndarray((len(words.text) + 1,), "<u8", padded, 0, (1,))
    length = words.end - words.start
    hashes = mix((eight[words.start] & _FIRST_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    done, longer = 8, np.flatnonzero(length > 8)
    while len(longer):
        piece = eight[words.start[longer] + done] & _FIRST_BYTES[np.minimum(length[longer] - done, 8)]
        hashes[longer] = mix(hashes[longer] * np.uint64(0x9E3779B97F4A7C15) + piece)
        done += 8
        longer = longer[length[longer] > done]
    return hashes


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted hashes.

    A text with fewer words has its whole word sequence as one run; a text without words has an empty set.
    """
    words = find_words(column)
    hashes = hash_words(words)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(min(size, len(hashes))):
        runs[: len(hashes) - k] = mix(runs[: len(hashes) - k] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:])
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            found = np.sort(runs[a : b - size + 1])
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + h)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
