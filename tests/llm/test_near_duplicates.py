"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from moodflow.llm import near_duplicates
from moodflow.llm.near_duplicates import near_duplicate_groups


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, threshold: Fraction, size: int) -> dict[int, tuple[int, int, int]]:
    sets = [shingles(text, size) for _, text in rows]
    label = list(range(len(rows)))
    links = [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= threshold * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    least = {x: min(rows[i][0] for i in range(len(rows)) if label[i] == x) for x in set(label)}
    return {rows[i][0]: (len(sets[i]), least[label[i]], links[i]) for i in range(len(rows))}


def made_up_texts() -> list[tuple[int, str | None]]:
    """Texts invented for the test: copies, edited copies of several strengths, very short, odd and empty ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "one two", "ONE  two", "é" * 40_000, "a b c d"]
    for length in (4, 9, 20, 60, 200, 900):
        base = rng.choices(vocabulary, k=length)
        texts += [" ".join(base)] * 3
        for edits in (1, 1, 1, 2, 3, 5, 8, 13, 21, 40):
            copy = list(base)
            for _ in range(min(edits, length)):
                copy[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append("\n".join(copy).upper())
    return [(1000 - i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("threshold,size", [(Fraction(9, 10), 3), (Fraction(4, 5), 5)])
def test_groups_equal_those_of_all_pairs(spark, threshold, size):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, content string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.links) for r in near_duplicate_groups(docs, threshold, size).collect()}
    assert got == brute_force(rows, threshold, size)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None), (None, "z")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id), r.links) for r in near_duplicate_groups(docs).collect())
    assert got == [("1", "1", 2), ("1", "1", 2), ("2", "2", 0), ("None", "1", 2), ("None", "None", 0)]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_texts_that_share_only_a_phrase_form_no_family():
    draw = np.random.default_rng(4)
    phrase = draw.integers(0, 1 << 63, 5, np.uint64)
    sets = [np.unique(np.r_[phrase, draw.integers(0, 1 << 63, 200, np.uint64)]) for _ in range(1000)]
    sketches = np.array([near_duplicates.sketch(s) for s in [*sets, sets[0][:-9]]])
    rows = {"signature": np.zeros(len(sketches), np.int64), "content": np.arange(len(sketches))}
    edges = near_duplicates._near_pairs(pa.table(rows | dict(zip(near_duplicates.SKETCH, sketches.T))))
    found = list(zip(edges.column("a").to_pylist(), edges.column("b").to_pylist()))
    assert (1000, 0) in found and len(found) < 10
