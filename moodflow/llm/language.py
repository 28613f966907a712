"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of their vectors, each first rotated by its place in the run; a text is
the sum of its runs, and a language the mean of its texts' unit vectors.  A text
has the language whose vector lies at the smallest angle to its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.words import LOWER, byte_view, slices

DIMENSIONS = 1024
UNKNOWN = "und"

# The alphabet: 0 for what is no letter, a to z, and the bytes of other letters dealt over the rest.
LETTERS = 40
_CLASS = np.array([0] * 128 + [27 + b % (LETTERS - 27) for b in range(128, 256)], dtype=np.int32)
_CLASS[ord("a") : ord("z") + 1] = np.arange(1, 27)


@cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The vector of every two letters that begin a run, and that of the letter that ends it."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None] * second[None]).reshape(-1, DIMENSIONS), letters


def text_vectors(column: pa.Array) -> np.ndarray:
    """A unit vector for each text; zero for texts without letters."""
    raw, offsets = byte_view(column)
    letters = _CLASS[LOWER[raw]]
    found = np.zeros((len(column), DIMENSIONS), np.float32)
    pairs, last = letter_vectors()
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        own = np.zeros(b - a + 2, np.int32)
        own[1:-1] = letters[a:b]
        runs = (own[:-2] * LETTERS + own[1:-1]) * LETTERS + own[2:]
        runs, times = np.unique(runs[runs > 0], return_counts=True)
        if len(runs):
            for at in range(0, len(runs), 1024):
                some = runs[at : at + 1024]
                found[row] += times[at : at + 1024].astype(np.float32) @ (pairs[some // LETTERS] * last[some % LETTERS]).astype(np.float32)
            found[row] /= max(np.linalg.norm(found[row]), 1e-9)
    return found


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether a text holds a letter of any script."""
    raw, offsets = byte_view(column)
    ends = np.r_[0, np.cumsum((_CLASS[LOWER[raw]] > 0) & (raw < 128))][offsets]
    found = ends[1:] > ends[:-1]
    for row in np.flatnonzero(~found):
        found[row] = any(c.isalpha() for c in column[int(row)].as_py() or "")
    return found


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows in slices(batch, "text"):
            vectors = text_vectors(rows.column("text"))
            languages = np.array(rows.column("lang").to_pylist(), object)
            for lang in set(languages):
                sums[lang] = sums.get(lang, 0) + vectors[languages == lang].sum(axis=0, dtype=np.float64)
    for lang, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(total)], ["lang", "dimension", "total"]
        )


def fit_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each language, from all ``docs`` (text, lang) whose lang is not null."""
    sums = (
        docs.where("lang is not null and text is not null").select("text", "lang")
        .mapInArrow(_sum_by_language, "lang string, dimension long, total double")
        .groupBy("lang", "dimension").agg(F.sum("total").alias("total"))
        .collect()  # as many numbers as languages times dimensions
    )
    profiles: dict[str, np.ndarray] = {}
    for r in sums:
        profiles.setdefault(r.lang, np.zeros(DIMENSIONS))[r.dimension] = r.total
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(profiles.items())}


def _identify(batches: Iterator[pa.RecordBatch], profiles: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    names = np.array([*profiles, UNKNOWN], object)
    table = np.array([*profiles.values(), np.zeros(DIMENSIONS)], np.float32)
    for batch in batches:
        for rows in slices(batch, "text"):
            cosine = text_vectors(rows.column("text")) @ table.T
            cosine[:, -1] = -2
            best = np.where(has_letter(rows.column("text")), cosine.argmax(axis=1), len(names) - 1)
            score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(names[best], pa.string()), pa.array(score)], [*rows.schema.names, "language", "likeness"]
            )


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``language`` and ``likeness`` (0 to 1), replacing columns of those names.

    Null texts and texts without any letter are ``und`` with likeness 0, and so is
    every text if there are no profiles.  Equal angles go to the first language by name.
    """
    docs = docs.drop("language", "likeness")
    schema = docs.select("*", F.lit("").alias("language"), F.lit(0.0).alias("likeness")).schema
    return docs.mapInArrow(partial(_identify, profiles=profiles), schema)
