"""Operators on small rows built by the tests, including repeated keys and a hot item."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from moodflow.functions.time import seconds_between, utc_day, utc_hour
from moodflow.operators import quality
from moodflow.operators import tweets as tw
from moodflow.plans.archive import merge_into_archive
from moodflow.sources import schemas

UTC = dt.timezone.utc


def test_utc_day_and_hour_ignore_the_session_time_zone(spark):
    ts = dt.datetime(2022, 4, 5, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_day("t").alias("d"), F.unix_micros(utc_hour("t")).alias("h")).first()
            assert row.d == dt.date(2022, 4, 5)
            assert row.h == int(dt.datetime(2022, 4, 5, 23, tzinfo=UTC).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_seconds_between_floors(spark):
    a = dt.datetime(2022, 4, 5, 0, 0, 0, tzinfo=UTC)
    df = spark.createDataFrame([(a + dt.timedelta(seconds=3600, microseconds=500), a),
                                (a - dt.timedelta(microseconds=1), a)], "late timestamp, early timestamp")
    assert [r.s for r in df.select(seconds_between("late", "early").alias("s")).collect()] == [3600, -1]


def test_repeat_counting_reports_copies_not_rows(spark):
    # Made-up training rows: one repeated three times, one bad code repeated twice.
    rows = [("4", 1, "good")] * 3 + [(" 4", 2, "x")] * 2 + [("0", 3, "   ")] + [("2", 4, "ok")]
    df = spark.createDataFrame(rows, "code string, post_id long, text string")
    checked = quality.with_repeats(df, quality.training_reason())
    counts = {r.reason: r.n for r in quality.reason_counts(checked).collect()}
    assert counts == {"ok": 2, "repeat": 2, "bad_code": 2, "no_text": 1}
    assert checked.count() == 5  # distinct rows plus one 'repeat' row, not seven rows


def test_archive_merge_prefers_the_feed_and_is_idempotent(spark):
    ts = dt.datetime(2022, 4, 5, tzinfo=UTC)
    archive = spark.createDataFrame([
        (1, "a", "A", ts, 1, 1, "old"), (1, "a", "A", ts, 5, 1, "older"),
        (2, "b", "B", ts, 3, 9, "keep"), (2, "b", "B", ts, 8, 2, "drop"),
    ], schemas.ARCHIVE)
    source = spark.createDataFrame([(1, "a", "A", ts, 0, 0, "new")], schemas.ARCHIVE)
    once = merge_into_archive(archive, source)
    got = {r.id: (r.text, r.from_feed) for r in once.collect()}
    assert got == {1: ("new", True), 2: ("keep", False)}
    twice = merge_into_archive(once.drop("from_feed"), source)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_latest_landing_picks_the_greatest_fetch_time(spark):
    t0 = dt.datetime(2022, 4, 5, tzinfo=UTC)
    rows = [(1, t0, 1), (1, t0 + dt.timedelta(hours=2), 7), (1, t0 + dt.timedelta(hours=1), 3),
            (2, t0, 4), (2, t0, 4)]
    df = spark.createDataFrame(rows, "id long, fetched_at timestamp, likes long")
    got = {r.id: r.likes for r in tw.latest_landing(df).collect()}
    assert got == {1: 7, 2: 4}


def test_sampling_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, "Positive" if i % 3 else "Negative") for i in range(2000)],
                               "id long, sentiment string")
    fractions = {"Positive": 0.1, "Negative": 0.5}
    a = sorted(r.id for r in tw.sample_by_key(df.repartition(1), fractions, "sentiment", "id", 7).collect())
    b = sorted(r.id for r in tw.sample_by_key(df.repartition(9), fractions, "sentiment", "id", 7).collect())
    assert a == b
    by_label = Counter(i % 3 != 0 for i in a)
    assert 80 < by_label[True] < 190 and 250 < by_label[False] < 420


def test_search_filters_combine(spark):
    ts = dt.datetime(2022, 4, 10, tzinfo=UTC)
    rows = [("covid today", ts, "en"), ("covid today", ts, "es"), ("covid", dt.datetime(2022, 4, 19, tzinfo=UTC), "en"),
            ("#CovidVaccine", dt.datetime(2022, 4, 5, tzinfo=UTC), "en"), (None, ts, "en")]
    df = spark.createDataFrame(rows, "text string, created_at timestamp, lang string")
    assert [r.text for r in tw.search(df).collect()] == ["covid today", "#CovidVaccine"]


def test_broadcast_check_counts_rows_and_string_bytes(spark):
    from moodflow.operators.joins import SizeBound, fits_broadcast, measure

    words = spark.createDataFrame([("a" * 1000, 1), ("bb", 2), (None, 3)], "word string, score int")
    bound = measure(words)
    assert bound == SizeBound(rows=3, string_bytes=1002)
    assert fits_broadcast(words)
    assert not fits_broadcast(words, max_rows=2)
    assert not fits_broadcast(words, max_bytes=1002 + 3 * 64 - 1)
    assert fits_broadcast(words, max_bytes=1002 + 3 * 64)


def test_group_carrying_keeps_hash_aggregation_and_columns(spark):
    from moodflow.operators.grouping import group_carrying

    df = spark.createDataFrame(
        [(1, "ann", 10, 2), (1, "ann", 10, 3), (2, None, 20, 5), (3, "bob", None, 7)],
        "k long, name string, t long, v long",
    )
    out = group_carrying(df, ["k"], ["name", "t"], F.sum("v").alias("s"))
    assert out.columns == ["k", "name", "t", "s"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "ann", 10, 5), (2, None, 20, 5), (3, "bob", None, 7)], key=str
    )
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
