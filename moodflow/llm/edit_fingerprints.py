"""Fingerprints of texts that stay alike under edits.

A random walk reads a text from the start and, at each step, copies the
character it stands on and then moves on or stays, as a random bit for that step
and character says.  All texts share the bits.  After an insertion, deletion or
replacement two walks soon fall into step again, so texts at a small edit
distance give walks at a small Hamming distance.

A fingerprint keeps 128 characters of the walk.  Each slot picks its place by
a random sequence of places, always the last one within the walk, so walks of
nearly the same length pick mostly the same places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.words import slices

SLOTS = 128

# The bits repeat after so many steps, and characters that agree in their low byte after mixing share them.
PERIOD = 1 << 13

# Characters walked over in one go.
SLICE = 4 << 20

# Texts are laid out in blocks of so many characters.
BLOCK = 64


@cache
def stays() -> np.ndarray:
    """For each step and kind of character, how many steps the walk spends there, this one included."""
    moves = np.random.default_rng(11).random((PERIOD, 256)) < 0.5
    moves[-1] = True
    found = np.ones((PERIOD, 256), np.int64)
    for step in range(PERIOD - 2, -1, -1):
        found[step] = np.where(moves[step], 1, found[step + 1] + 1)
    return found


@cache
def advances() -> np.ndarray:
    """``stays`` in units of a table row, with as many rows of the next period as a walk can enter within a block."""
    table = stays()
    return np.concatenate([table, table[: BLOCK * int(table.max())]]).reshape(-1) << 8


@cache
def places() -> np.ndarray:
    """For each slot, growing places; the last one below any length is spread evenly over that length."""
    u = np.random.default_rng(12).random((SLOTS, 120))
    found = np.zeros((SLOTS, 121))
    found[:, 0] = 1
    for k in range(120):
        found[:, k + 1] = np.minimum(np.floor(found[:, k] / u[:, k]) + 1, 1e15)
    return found.astype(np.int64) - 1


def walk(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text (code points), the step at which its walk leaves each character."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    flat = np.zeros(int(blocks.sum()) * BLOCK, np.uint8)
    for i, b in zip(order, first.tolist()):
        flat[b * BLOCK : b * BLOCK + len(texts[i])] = texts[i] * np.uint32(0x9E3779B1) >> np.uint32(7) & np.uint32(255)
    kinds = flat.reshape(-1, BLOCK)
    left = np.zeros(kinds.shape, np.int64)
    table = advances()
    done = np.zeros(len(order), np.int64)
    # All texts walk at once, a character at a time; the shorter ones drop out at the end of the list.
    for k in range(int(blocks[0]) if len(blocks) else 0):
        n = int(np.searchsorted(-blocks, -k, "left"))
        here = kinds[first[:n] + k].T.astype(np.int64, order="C")
        rows = np.empty((BLOCK + 1, n), np.int64)
        rows[0] = (done[:n] & (PERIOD - 1)) << 8
        at, stay = np.empty(n, np.int64), np.empty(n, np.int64)
        for before, after, kind in zip(rows, rows[1:], here):
            np.add(before, kind, out=at)
            table.take(at, out=stay, mode="clip")
            np.add(before, stay, out=after)
        steps = (rows[1:] - rows[0] >> 8) + done[:n]
        left[first[:n] + k] = steps.T
        done[:n] = steps[-1]
    leaves = left.reshape(-1)
    found = [leaves[:0]] * len(texts)
    for i, b in zip(order, first.tolist()):
        found[i] = leaves[b * BLOCK : b * BLOCK + len(texts[i])]
    return found


def fingerprints(texts: list[str | None]) -> list[str]:
    """A fingerprint for each text: two hexadecimal digits a slot; equal for equal texts, empty for null and empty ones."""
    found: list[str] = []
    at = 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (upto == at or size + len(texts[upto] or "") <= SLICE):
            size += len(texts[upto] or "")
            upto += 1
        points = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), "<u4") for t in texts[at:upto]]
        for text, left in zip(points, walk(points)):
            if not len(text):
                found.append("")
                continue
            own = places()
            chosen = own[np.arange(SLOTS), (own < left[-1]).sum(axis=1) - 1]
            seen = text[np.searchsorted(left, chosen, "right")].astype(np.uint64)
            found.append(((seen * np.uint64(0x9E3779B1) >> np.uint64(9)) & np.uint64(255)).astype(np.uint8).tobytes().hex())
        at = upto
    return found


def _add(batches: Iterator[pa.RecordBatch], columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, next(iter(columns))):
            # The columns' texts walk together: a walk takes as long as its longest text, however few the others are.
            both = fingerprints([t for text in columns for t in rows.column(text).to_pylist()])
            found = [pa.array(both[i * rows.num_rows : (i + 1) * rows.num_rows], pa.string()) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*rows.columns, *found], [*rows.schema.names, *columns.values()])


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint for each text column in ``columns`` (text column: fingerprint column).

    Fingerprint columns that are there already are replaced.
    """
    docs = docs.drop(*columns.values())
    schema = docs.select("*", *[F.lit("").alias(c) for c in columns.values()]).schema
    return docs.mapInArrow(partial(_add, columns=columns), schema)


def likeness(a: str, b: str) -> Column:
    """The share of slots in which two fingerprints agree, 0 to 1; 1 for two empty ones, 0 if one is empty or null."""
    slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    same = F.aggregate(slots, F.lit(0), lambda n, i: n + (F.substring(F.col(a), i * 2 + 1, F.lit(2)) == F.substring(F.col(b), i * 2 + 1, F.lit(2))).cast("int"))
    return (
        F.when(F.col(a).isNull() | F.col(b).isNull(), 0.0)
        .when(F.col(a) == F.col(b), 1.0)
        .when((F.col(a) == "") | (F.col(b) == ""), 0.0)
        .otherwise(same / F.lit(float(SLOTS)))
    )


def similar_pairs(docs: DataFrame, least: float = 0.8, bands: int = 16) -> DataFrame:
    """Edges (a, b, likeness) between documents (doc_id, fingerprint) that are at least ``least`` alike.

    A band is the slots of one part of the fingerprint; documents that agree on a
    whole band are candidates.  Each is compared with the smallest id of its band,
    not with all of them, so a band that very many documents share gives one edge
    for each.  Empty fingerprints and null ids have no edges.
    """
    width = 2 * SLOTS // bands
    cut = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.concat_ws(":", i.cast("string"), F.substring(F.col("fingerprint"), i * width + 1, F.lit(width))))
    keyed = docs.where("doc_id is not null and fingerprint != ''").select("doc_id", "fingerprint", F.explode(cut).alias("band"))
    first = keyed.groupBy("band").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        keyed.join(first, "band")
        .select(F.col("first.doc_id").alias("a"), F.col("first.fingerprint").alias("_a"), F.col("doc_id").alias("b"), F.col("fingerprint").alias("_b"))
        .where("a < b").distinct()
        .withColumn("likeness", likeness("_a", "_b"))
        .where(F.col("likeness") >= least)
        .select("a", "b", "likeness")
    )
