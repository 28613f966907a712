"""Budgets of groups worked out by hand, and whole epochs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from moodflow.llm.jobs import mixture
from moodflow.llm.mixing import mix

def levels():
    return {"language": F.col("lang"), "origin": F.col("source")}


def words(spark, sizes: dict[tuple[str | None, str | None], int]):
    rows = [(i, "word " * 10, lang, source, 0) for (lang, source), n in sizes.items() for i in range(n)]
    return spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, tokens int")


def test_shortages_go_to_siblings_first(spark):
    # 400 documents of 10 words; a budget of 200 documents gives each language 100.  "a" has 20 of its 50, so "b" gets 80.
    docs = words(spark, {("en", "a"): 20, ("en", "b"): 180, ("de", "a"): 100, (None, None): 100})
    got = Counter((r.lang, r.source) for r in mix(docs.where("lang is not null"), levels(), budget=2 / 3, epochs=1).collect())
    assert got[("en", "a")] == 20 and got[("en", "b")] == 80 and got[("de", "a")] == 100
    got = Counter(r.lang for r in mix(docs, levels(), budget=0.75, epochs=1).collect())
    assert got == {"en": 100, "de": 100, None: 100}


def test_epochs_and_weights(spark):
    docs = words(spark, {("en", "a"): 10, ("en", "b"): 90})
    chosen = mix(docs, levels(), weights=[F.lit(1), F.when(F.col("origin") == "a", 3).otherwise(7)], budget=1, epochs=4)
    got = Counter((r.source, r.epoch) for r in chosen.collect())
    assert [got[("a", e)] for e in (1, 2, 3)] == [10, 10, 10] and got[("b", 1)] == 70
    assert chosen.columns == [*docs.columns, "epoch"]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, "s"), (1, "", "en", None), (1, "", "en", None)], "doc_id long, text string, lang string, source string")
    assert mix(docs, levels(), budget=1, epochs=1).count() == 3
    assert mix(docs.limit(0), levels()).count() == 0


def test_mixture_reaches_its_targets(spark):
    # 9000, 4000 and 1000 words in three classes: by the root of their sizes they weigh 3 : 2 : 1.
    sizes = {"note": (100, 10), "article": (90, 100), "long": (4, 1000)}
    lengths = {"note": 50, "article": 5000, "long": 20_000}
    rows = [(" ".join(["w" * (lengths[c] // words)] * words), c) for c, (n, words) in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, t, "en", "s", c) for i, (t, c) in enumerate(rows)], "doc_id long, text string, lang string, source string, kind string")
    got = Counter()
    for r in mixture(docs).collect():
        got[r.kind] += sizes[r.kind][1]
    total = sum(got.values())
    assert got["article"] == 9000
    assert all(abs(got[c] / total - share) < 0.05 for c, share in {"article": 3 / 6, "long": 2 / 6, "note": 1 / 6}.items())


def test_other_columns_come_back_whatever_their_names(spark):
    names = ["row", "full", "rest", "last", "at", "stretch", "before", "upto", "passes", "budget", "capacity", "weight", "node", "_level0"]
    docs = words(spark, {("en", "a"): 3}).select("*", *[F.lit(n).alias(n) for n in names])
    chosen = mix(docs, levels(), budget=1, epochs=1)
    assert chosen.columns == [*docs.columns, "epoch"]
    assert all(r[n] == n for r in chosen.collect() for n in names) and chosen.count() == 3
