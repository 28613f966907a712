"""Toxicity learnt from made-up texts, some of them with invented insults."""

from __future__ import annotations

import random

from moodflow.llm.toxicity import fit_toxicity, score_toxicity


def made_up(rng: random.Random, toxic: bool) -> str:
    words = rng.choices([f"w{i}" for i in range(300)], k=60)
    if toxic:
        words[rng.randrange(60)] = rng.choice(["Zorgbrain!", "flurbface,"])
        words[rng.randrange(60)] = rng.choice(["zorgbrain", "FLURBFACE"])
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(3000)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    # Only half of the toxic training texts are known to be toxic.
    known = spark.createDataFrame([(i,) for i, _, toxic in rows if toxic and i < 2000 and i % 2], "doc_id long")
    model = fit_toxicity(docs.where("doc_id < 2000"), known, prior=0.2)
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs.where("doc_id >= 2000"), model).collect()}
    right = sum((got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 2000)
    assert right >= 980


def test_odd_rows_and_no_examples(spark):
    docs = spark.createDataFrame([(None, None, 9), (1, "", 9), (1, "a " * 100_000, 9)], "doc_id long, text string, toxicity int")
    model = fit_toxicity(docs, docs.limit(0), prior=0.2)
    got = score_toxicity(docs, model).collect()
    assert [round(r.toxicity, 6) for r in got] == [0.2] * 3
    assert score_toxicity(docs.limit(0), model).collect() == []
