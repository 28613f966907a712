"""Token ids of many texts from a byte-level BPE tokenizer file.

Such a tokenizer splits a text before it merges anything, and always at the
start of white space that follows a visible character.  So a text's ids are the
ids of its pieces between those places, one after another, and every distinct
piece of a slice of texts needs to be encoded once only.

Where the same vocabulary also lies beside the tokenizer file as a rank file,
pieces of ASCII and Latin, Greek or Cyrillic letters are encoded in long runs by
the faster library that reads it; both give the same ids.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from moodflow.llm.words import WHITE_SPACE, Words, byte_view, hash_words

# Pieces encoded at a time by the tokenizer; each becomes an object of some hundred bytes.
ENCODED = 10_000

# How the tokenizer splits a text before merging, as published with its rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


@cache
def ranked(path: str) -> tuple[tiktoken.Encoding, np.ndarray] | None:
    """The encoder of the rank file beside the tokenizer file, and the number of bytes of each id."""
    path = os.path.splitext(path)[0] + ".tiktoken"
    if not os.path.exists(path):
        return None
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for piece, rank in ranks.items():
        sizes[rank] = len(piece)
    return tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def visible_before(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each place is surely visible.

    That holds for ASCII but white space and control characters, and for the two-byte letters from U+00C0 on.
    """
    last, lead = text[at - 1], text[np.maximum(at - 2, 0)]
    return (last > 0x20) & (last < 0x7F) | (last >= 0x80) & (lead >= 0xC3) & (lead < 0xE0)


def piece_starts(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: with each text, and at white space after a surely visible character."""
    white = np.flatnonzero(WHITE_SPACE[text[1:]]) + 1
    starts = np.sort(np.r_[offsets[:-1], white[visible_before(text, white)]], kind="stable")
    return starts[np.r_[starts[1:] > starts[:-1], True] & (starts < len(text))]


def encode_pieces(text: np.ndarray, start: np.ndarray, end: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces, and how many each has."""
    raw = text.tobytes()
    fast = ranked(path)
    joined = np.zeros(len(start), bool)
    if fast:
        # A run of pieces falls apart where they meet if each starts with white space and ends visibly.
        odd = np.r_[0, np.cumsum((text >= 0xE0) | (text == ord("<")))]
        joined = WHITE_SPACE[text[start]] & visible_before(text, end) & (odd[end] == odd[start])
    lengths = np.zeros(len(start), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    own = np.flatnonzero(joined)
    if len(own):
        encoder, sizes = fast
        ids = np.array(encoder.encode_ordinary(b"".join([raw[a:b] for a, b in zip(start[own], end[own])]).decode()), np.uint32)
        upto = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(end[own] - start[own])) + 1
        lengths[own] = np.diff(np.r_[0, upto])
        found.append((own, ids))
    rest = np.flatnonzero(~joined)
    for i in range(0, len(rest), ENCODED):
        own = rest[i : i + ENCODED]
        ids = [e.ids for e in tokenizer(path).encode_batch_fast([raw[a:b].decode() for a, b in zip(start[own], end[own])], add_special_tokens=False)]
        lengths[own] = [len(x) for x in ids]
        found.append((own, np.array([x for piece in ids for x in piece], np.uint32)))
    begin = np.cumsum(lengths) - lengths
    every = np.zeros(lengths.sum(), np.uint32)
    for own, ids in found:
        every[spread(begin[own], lengths[own])] = ids
    return every, lengths


def spread(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places begin[i], begin[i] + 1, ... of all runs, one run after another."""
    ends = np.cumsum(length)
    return np.repeat(begin - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)


def encode(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, and where each text's ids begin (the last offset is the end).  Null texts have none."""
    text, offsets = byte_view(column)
    if not len(text):
        return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
    start = piece_starts(text, offsets)
    end = np.r_[start[1:], len(text)]
    _, first, at = np.unique(hash_words(Words(text, start, end, offsets)), return_index=True, return_inverse=True)
    ids, lengths = encode_pieces(text, start[first], end[first], path)
    begin = np.cumsum(lengths) - lengths
    size = lengths[at]
    return ids[spread(begin[at], size)], np.r_[0, np.cumsum(size)][np.searchsorted(start, offsets)]
