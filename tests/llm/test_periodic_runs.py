"""Runs and collapsed texts against a search of all stretches."""

from __future__ import annotations

import random

import numpy as np

from moodflow.llm.periodic_runs import Extensions, collapse_runs


def brute_runs(words):
    """All stretches with their smallest periods, by trying every period on the whole text."""
    found, n = {}, len(words)
    for p in range(1, n // 3 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p):
                found.setdefault((i, j + p), p)
            i = max(j, i) + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def texts(seed):
    """Texts made up for the test: few different words, with stretches of them repeated and broken."""
    rng = random.Random(seed)
    for _ in range(150):
        words = [rng.choice("ab" if rng.random() < 0.3 else "abcdefghij") for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            part = [rng.choice(["a", "b", "Long-word", "é"]) for _ in range(rng.randrange(1, 40))]
            words += (part * rng.randrange(1, 9))[: rng.randrange(1, 300)]
            if rng.random() < 0.5 and words:
                words[rng.randrange(len(words))] = "z"
        yield "".join(w + rng.choice([" ", "  ", "\n", "\t "]) for w in words)


def test_runs_equal_a_search_of_all_stretches(spark):
    rows = list(enumerate([None, "", " \n", "a", "a " * 23, "A " * 12 + "a " * 12, "x y " * 5000, "a\x1cb " * 30, *texts(1), *texts(2)]))
    rows += [(1000 + i, t) for i, t in rows]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, runs string, n_words int").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(rows)
    some = 0
    for doc_id, text in rows:
        words = [w for w in (text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
        runs = brute_runs(words)
        some += len(runs)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        r = got[doc_id]
        assert [tuple(x) for x in r.runs] == runs and r.n_words == len(words)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert some > 200


def test_equal_words_from_two_places_on():
    rng = np.random.default_rng(3)
    words = np.tile(rng.integers(1, 4, 700).astype(np.uint64), 5)
    words[rng.integers(0, 3500, 6)] = 9
    marked, text = np.r_[words, np.uint64(77)], np.zeros(3501, np.int64)
    a, b = rng.integers(0, 3500, (2, 3000))
    a, b = a[a != b], b[a != b]
    a[:500] = np.abs(b[:500] - 700)
    a, b = a[a != b], b[a != b]

    def equal(i, j):
        n = 0
        while max(i, j) + n < 3500 and words[i + n] == words[j + n]:
            n += 1
        return n

    got = Extensions(marked, text)(a, b)
    assert got.tolist() == [equal(i, j) for i, j in zip(a.tolist(), b.tolist())] and got.max() > 500


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
