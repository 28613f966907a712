"""Exact duplicates against plain Python, in one batch and over several."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from moodflow.llm.digest_index import add_digests, look_up, open_index, text_digests

# Texts invented for the test.
TEXTS = [None, "", "Same text", "same TEXT", "same text ", "É", "é", "x" * 100_000, "X" * 100_000, " "]


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_one_batch_keeps_the_largest_id(spark, tmp_path):
    rows = [(i, TEXTS[i % 10], "x", i) for i in range(300)] + [(7, TEXTS[7], "x", 0)] * 2 + [(None, "alone", "x", 0)]
    rows += [(1000 + i, "hot", "x", i) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, kept int").repartition(5)
    digests = text_digests(docs)
    index = open_index(spark, str(tmp_path / "index"), buckets=3)
    add_digests(index, digests)
    groups = defaultdict(list)
    for doc_id, text, _, _ in rows:
        groups[lowered(text)].append(doc_id)
    expected = sorted(
        (d or -1, max(ids, key=lambda i: i or -1) or -1, len(ids), sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for d in ids
    )
    got = look_up(index, digests).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id or -1, r.keep_id or -1, r.group_size, r.digest.hex()) for r in got) == expected
    kept = [r.digest.hex() for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_later_batches_yield_to_what_the_index_holds(spark, tmp_path):
    path = str(tmp_path / "index")
    first = text_digests(spark.createDataFrame([(5, "a"), (6, "A"), (7, "b")], "doc_id long, text string"))
    add_digests(open_index(spark, path, buckets=4), first)
    second = text_digests(spark.createDataFrame([(8, "a"), (9, "c"), (1, "c")], "doc_id long, text string"))
    again = open_index(spark, path, buckets=9)  # keeps its four buckets
    for _ in range(2):
        add_digests(again, second)
    assert spark.table(again.table).count() == 3
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in look_up(again, second).collect()}
    assert found == {8: (6, 1, False), 9: (9, 2, True), 1: (9, 2, False)}
    assert {r.doc_id for r in look_up(again, first).where("kept").collect()} == {6, 7}


def test_the_index_is_not_shuffled(spark, tmp_path):
    digests = text_digests(spark.createDataFrame([(i, str(i)) for i in range(100)], "doc_id long, text string"))
    index = open_index(spark, str(tmp_path / "index"), buckets=8)
    add_digests(index, digests)
    firsts = digests.groupBy("digest").count()
    plan = firsts.join(spark.table(index.table).hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_no_rows(spark, tmp_path):
    digests = text_digests(spark.createDataFrame([], "doc_id long, text string"))
    index = open_index(spark, str(tmp_path / "index"))
    add_digests(index, digests)
    assert look_up(index, digests).collect() == []
