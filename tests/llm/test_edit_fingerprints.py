"""Fingerprints of texts that were edited at random."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from moodflow.llm import edit_fingerprints
from moodflow.llm.edit_fingerprints import BLOCK, PERIOD, SLOTS, fingerprints, likeness, similar_pairs, stays, walk, with_fingerprints


def edited(rng: random.Random, text: str, edits: int) -> str:
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "yz"])
    return "".join(letters)


def test_fewer_edits_are_more_alike(spark):
    rng = random.Random(1)
    rows = []
    for i in range(60):
        text = "".join(rng.choices("etaoin shrdlu", k=1500))
        rows.append((i, text, edited(rng, text, 5), edited(rng, text, 150), "".join(rng.choices("etaoin shrdlu", k=1500))))
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string, c string, d string")
    found = with_fingerprints(docs, {x: f"f{x}" for x in "abcd"})
    near = [sum(r[0] for r in found.select(likeness("fa", f"f{x}")).collect()) / 60 for x in "bcd"]
    assert near[0] > 0.8 and near[0] > near[1] > near[2] and near[2] < 0.25


def test_odd_texts():
    long_text = "ab" * 200_000
    found = fingerprints([None, "", "a", "a", "é\U0001f600", long_text, long_text])
    assert found[:2] == ["", ""] and found[2] == found[3] and found[5] == found[6]
    assert all(len(f) == 2 * SLOTS for f in found[2:])
    assert fingerprints([]) == []


def test_walks_of_many_texts_are_those_of_each_character_by_character():
    rng = random.Random(3)
    lengths = [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 700, 2 * PERIOD, 0, 5]
    texts = [np.array([rng.choice([97, 98, 233, 0x1F600]) for _ in range(n)], "<u4") for n in lengths]
    for text, found in zip(texts, walk(texts), strict=True):
        step, leaves = 0, []
        for c in text.tolist():
            step += int(stays()[step % PERIOD, c * 0x9E3779B1 >> 7 & 255])
            leaves.append(step)
        assert found.tolist() == leaves


def test_columns_walk_together(monkeypatch):
    walks = []
    monkeypatch.setattr(edit_fingerprints, "walk", lambda texts: walks.append(len(texts)) or walk(texts))
    batch = pa.RecordBatch.from_pydict({"a": ["one", None, "three"], "b": ["four", "one", ""]})
    (found,) = edit_fingerprints._add(iter([batch]), {"a": "fa", "b": "fb"})
    assert walks == [6]
    assert found.column("fa").to_pylist() == fingerprints(["one", None, "three"])
    assert found.column("fb").to_pylist() == fingerprints(["four", "one", ""])


def test_pairs_of_copies(spark):
    rng = random.Random(2)
    text = "".join(rng.choices("etaoin shrdlu", k=3000))
    rows = [(1, text), (2, text), (3, edited(rng, text, 3)), (4, "".join(rng.choices("etaoin shrdlu", k=3000))), (5, None), (None, text)]
    docs = with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), {"text": "fingerprint"})
    assert {(r.a, r.b) for r in similar_pairs(docs).collect()} >= {(1, 2)}
    assert all(r.b != 4 for r in similar_pairs(docs).collect())
