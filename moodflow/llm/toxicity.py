"""Toxicity scores from a linear classifier learnt from confirmed toxic texts and unlabelled ones.

Absent labels say nothing, so no text is taken as a clean example.  Training
minimises the non-negative positive-unlabelled risk: the share of toxic texts
among the unlabelled (the class prior) is known, so the loss that they cause is
taken off the loss of the unlabelled texts, and where more would be taken off
than is there, the step is undone instead of fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.words import NOT_ALPHANUMERIC, find_words, hash_words, slices

# Bounds of the training sample, and so of the words that the model can have.
MAX_TOXIC = 4_000
MAX_UNLABELLED = 10_000

# A word enters the model if toxic texts hold it this many standard errors more or less often.
LEAST_DEVIATION = 4.5


class ToxicityModel(NamedTuple):
    """Hashes of the model's words in ascending order, their weights, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def word_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct alphanumeric words: (row, hash) pairs."""
    words = find_words(column, NOT_ALPHANUMERIC)
    hashes = hash_words(words)
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])][: len(row)]
    return row[new], hashes[new]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            row, hashes = word_sets(rows.column("text"))
            ends = np.searchsorted(row, np.arange(rows.num_rows + 1))
            packed = [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.array(packed, pa.binary())], ["toxic", "words"])


def fit_toxicity(docs: DataFrame, toxic_ids: DataFrame, prior: float, seed: int = 1) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) those named by ``toxic_ids`` (doc_id) against all.

    At most MAX_TOXIC toxic and MAX_UNLABELLED other documents are taken, in the
    order of a seeded hash of their ids; nothing else of the corpus is gathered.
    Without toxic examples every text scores ``prior``.
    """
    pick = F.xxhash64("doc_id", F.lit(seed))
    toxic = toxic_ids.where("doc_id is not null").select("doc_id").distinct().orderBy(pick).limit(MAX_TOXIC)
    others = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(pick).limit(MAX_UNLABELLED)
    picked = toxic.withColumn("toxic", F.lit(1)).union(others.withColumn("toxic", F.lit(0)))
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")  # at most MAX_TOXIC + MAX_UNLABELLED rows of two numbers
        .select("toxic", "text")
        .mapInArrow(_hashed, "toxic int, words binary")
        .toArrow()
    )
    label = sample.column("toxic").to_numpy() == 1
    sets = [np.frombuffer(x, np.uint64) for x in sample.column("words").to_pylist()]
    if not label.any() or label.all():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    return train(sets, label, prior)


def train(sets: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int = 250, rate: float = 0.08) -> ToxicityModel:
    """Fit word weights to hashed word sets; ``toxic`` marks the confirmed examples among them."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    words, at = np.unique(np.concatenate(sets), return_inverse=True)
    p = np.bincount(at[toxic[row]], minlength=len(words)) / toxic.sum()
    u = np.bincount(at[~toxic[row]], minlength=len(words)) / (~toxic).sum()
    both = (p * toxic.sum() + u * (~toxic).sum()) / len(toxic)
    deviation = np.abs(p - u) / np.sqrt(both * (1 - both) * (1 / toxic.sum() + 1 / (~toxic).sum()) + 1e-9)
    chosen = np.flatnonzero(deviation >= LEAST_DEVIATION)
    column = np.full(len(words), -1)
    column[chosen] = np.arange(len(chosen))
    inside = column[at] >= 0
    # Each text holds its words of the model and, for the bias, one more that all texts have.
    row = np.r_[row[inside], np.arange(len(sets))]
    column = np.r_[column[at[inside]], np.full(len(sets), len(chosen))]

    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        # The loss of a text is its probability of the wrong class.
        y = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column]), -30, 30)))
        yp, yu = y[toxic], y[~toxic]
        slope_p, slope_u = (np.bincount(column, (y * (1 - y) * m)[row]) / m.sum() for m in (toxic, ~toxic))
        clean_risk = yu.mean() - prior * yp.mean()
        clean_slope = slope_u - prior * slope_p
        gradient = clean_slope - prior * slope_p if clean_risk >= 0 else -clean_slope
        gradient = gradient + 1e-5 * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(words[chosen], w[:-1], float(w[-1]))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            total = np.full(rows.num_rows, model.bias)
            if len(model.words):
                words = find_words(rows.column("text"), NOT_ALPHANUMERIC)
                hashes = hash_words(words)
                at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
                hit = np.flatnonzero(model.words[at] == hashes)
                row = np.searchsorted(words.first, hit, "right") - 1
                pairs = np.unique(row * len(model.words) + at[hit])
                total += np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], rows.num_rows)
            score = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score)], [*rows.schema.names, "toxicity"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``toxicity`` from 0 to 1, replacing any column of that name.

    Null and empty texts score as texts without any word of the model.
    """
    docs = docs.drop("toxicity")
    return docs.mapInArrow(partial(_score, model=model), docs.select("*", F.lit(0.0).alias("toxicity")).schema)
