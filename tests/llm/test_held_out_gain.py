"""The gain from context against a model counted in plain Python, and a source whose text the corpus lacks."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from moodflow.llm import held_out_gain, ngram_model
from moodflow.llm.held_out_gain import context_gain


def expected(rows: list[tuple]) -> dict:
    held = [(source, (text or "").split()) for i, source, text in rows if i % 7 == 0]
    follow: dict[tuple, Counter] = defaultdict(Counter)
    for i, _, text in rows:
        if i % 7:
            words = (text or "").split()
            for at, w in enumerate(words):
                for size in range(min(at, 2) + 1):
                    follow[tuple(words[at - size : at])][w] += 1
    single = follow[()]

    def chance(context: tuple, w: str) -> float:
        if not context:
            return (single[w] + 0.5) / (sum(single.values()) + 0.5 * (len(single) + 1))
        shorter, own = chance(context[1:], w), follow.get(context)
        return (own[w] + len(own) * shorter) / (sum(own.values()) + len(own)) if own else shorter

    gains: dict = defaultdict(list)
    for source, words in held:
        gains[source] += [math.log10(chance(tuple(words[max(i - 2, 0) : i]), w) / chance((), w)) for i, w in enumerate(words)]
    n_docs = Counter(source for source, words in held if words)
    return {s: (n_docs[s], len(g), pytest.approx(sum(g) / len(g))) for s, g in gains.items() if g}


def test_gain_equals_a_plain_count(spark):
    # Texts made up for the test: most go round in a fixed order of words, those of one source are shuffled.
    draw, order = random.Random(3), [f"w{i}" for i in range(40)]
    rows: list[tuple] = []
    for i in range(400):
        source = draw.choice(["a", "b", None, "odd"])
        start, n = draw.randrange(40), draw.choice([0, 1, 2, 30])
        text = [order[(start + k) % 40] for k in range(n)]
        if source == "odd":
            draw.shuffle(text)
            text = [w if i % 7 else w + draw.choice(["", "x"]) for w in text]
        rows.append((i, source, " \n".join(text) if n or i % 2 else None))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.source: (r.n_docs, r.n_words, r.gain) for r in context_gain(docs, docs.doc_id % 7 == 0, "source").collect()}
    assert got == expected(rows)
    assert got["odd"][2] < min(got[s][2] for s in ("a", "b", None)) / 2
    assert context_gain(docs.limit(0), docs.doc_id % 7 == 0, "source").count() == 0


def test_a_word_takes_few_bytes_on_its_way():
    words = [f"word{n}" for n in np.random.default_rng(2).integers(0, 5000, 60_000)]
    batch = pa.record_batch({"text": [" ".join(words)], "trains": [True], "asked": [False], "_row": [0]})
    sent = ngram_model.send_runs(iter([batch]), 8, held_out_gain.CONTEXT_BITS, held_out_gain.WORD_BITS, held_out_gain._words)
    assert sum(message.nbytes for message in sent) < 32 * len(words)  # for its runs of one, two and three words
