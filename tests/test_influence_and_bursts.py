"""Revised counts, influence by mentions, hashtag bursts and repaired texts against brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re

import numpy as np
import pytest

from compare import assert_same_rows, duckdb_rows
from moodflow.functions.text import repair_misread_utf8
from moodflow.plans import archive, bursts, influence, revisions
from moodflow.plans.reports import _MENTIONS
from moodflow.plans.sql_fragments import latest_feed_cte
from moodflow.sources import tables


def test_revised_counts_match_their_sql(spark, medium_tables):
    assert_same_rows(revisions.sentiment_revisions(spark, medium_tables), revisions.SENTIMENT_REVISIONS_SQL, medium_tables)


def dense_influence(accounts: set[str], links: set[tuple[str, str]]) -> dict[str, float]:
    names = sorted(accounts)
    place = {a: i for i, a in enumerate(names)}
    steps = np.zeros((len(names), len(names)))
    for a, b in links:
        steps[place[a], place[b]] = 1
    out = steps.sum(axis=1, keepdims=True)
    steps = np.where(out > 0, steps / np.maximum(out, 1), 1 / len(names))
    shares = np.linalg.solve(np.eye(len(names)) - 0.85 * steps.T, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, shares))


def test_influence_equals_the_dense_solution(spark, small_tables):
    _, posts = duckdb_rows(f'WITH {latest_feed_cte()} SELECT "user".screen_name, {_MENTIONS} FROM latest_feed', small_tables)
    links = {(a, b) for a, handles in posts for b in handles or [] if a is not None and a != b}
    accounts = {a for a, _ in posts if a is not None} | {b for _, handles in posts for b in handles or []}
    want = dense_influence(accounts, links)
    got = influence.mention_influence(spark, small_tables).collect()
    assert {r.screen_name for r in got} == accounts and len(got) == len(accounts)
    assert all(abs(r.influence / want[r.screen_name] - 1) < 1e-3 for r in got)
    assert sum(r.influence for r in got) == pytest.approx(1)
    assert all(r.n_mentioned_by == sum(b == r.screen_name for _, b in links) for r in got[:50])


def test_influence_settles_in_a_closed_circle_and_without_any_links(spark):
    # Accounts made up for the test: a circle of two that a third one feeds, and one alone.
    accounts = spark.createDataFrame([(a,) for a in "abcd"], "screen_name string")
    links = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "source string, target string")
    want = dense_influence(set("abcd"), {("a", "b"), ("b", "a"), ("c", "a")})
    got = {r.screen_name: r.influence for r in influence.influence(accounts, links).collect()}
    assert got == pytest.approx(want, rel=1e-3)
    assert {r.influence for r in influence.influence(accounts, links.limit(0)).collect()} == {0.25}
    assert influence.influence(accounts.limit(0), links.limit(0)).count() == 0


def test_a_pass_brings_no_accounts_to_the_driver(spark):
    state = spark.range(9).selectExpr("id account", "1.0D total", "1.0D arrived")
    weighted = spark.range(9).selectExpr("id source", "8 - id target", "0.85D part")
    assert "Broadcast" not in influence._follow(state, weighted)._jdf.queryExecution().executedPlan().toString()


def cheapest_division(used: list[int], posts: list[int]) -> list[tuple[int, int, int]]:
    """Every division of the hours into calm and burst, tried one after another."""
    p, n = sum(used) / sum(posts), len(used)

    def cost(burst: tuple[bool, ...]) -> float:
        total = 0.0
        for i, b in enumerate(burst):
            q = 3 * p if b else p
            total += -used[i] * math.log(q) - (posts[i] - used[i]) * math.log(1 - q)
            total += math.log(n) if b and (i == 0 or not burst[i - 1]) else 0
        return total

    best = min(itertools.product((False, True), repeat=n), key=lambda b: (round(cost(b), 9), sum(b)))
    runs = [list(g) for b, g in itertools.groupby(range(n), key=lambda i: best[i]) if b]
    return [(r[0], r[-1], sum(used[i] for i in r)) for r in runs]


def test_bursts_equal_the_best_of_all_divisions(spark):
    # Hourly counts made up for the test; hours without posts are among them, the first and last have some.
    draw = random.Random(4)
    start = dt.datetime(2022, 4, 5, 10, tzinfo=dt.timezone.utc)
    posts = [draw.choice([0, 20, 40, 60]) for _ in range(12)]
    posts[0] = posts[-1] = 30
    rows, want = [(None, start + dt.timedelta(hours=i), n) for i, n in enumerate(posts) if n], set()
    for t in range(60):
        peak = draw.randrange(12)
        used = [min(n, draw.choice([0, 0, 1, 2]) + (draw.randrange(4, 20) if abs(i - peak) < 2 else 0)) for i, n in enumerate(posts)]
        rows += [(f"#t{t}", start + dt.timedelta(hours=i), n) for i, n in enumerate(used) if n]
        if 0 < 3 * sum(used) < sum(posts):
            want |= {(f"#t{t}", *run) for run in cheapest_division(used, posts)}
    rows += [("#always", start + dt.timedelta(hours=i), n) for i, n in enumerate(posts) if n]
    counts = spark.createDataFrame(rows, "tag string, hour timestamp, n long")
    first = start.timestamp()
    found = bursts.tag_bursts(counts).selectExpr("tag", "unix_seconds(started_at) a", "unix_seconds(ended_at) b", "n_posts").collect()
    assert {(r.tag, (r.a - first) // 3600, (r.b - first) // 3600, r.n_posts) for r in found} == want and len(found) == len(want) > 20
    assert bursts.tag_bursts(counts.limit(0)).count() == 0


def repaired(text: str | None) -> str | None:
    def run(found: re.Match) -> str:
        try:
            return b"".join(c.encode("latin-1") if 0x80 <= ord(c) < 0xA0 else c.encode("cp1252") for c in found[0]).decode()
        except UnicodeError:
            return found[0]

    return None if text is None else re.sub(r"[^\x00-\x7f]+", run, text)


def test_misread_texts_come_back_and_others_stay(spark):
    # Texts made up for the test, some garbled on purpose.
    plain = ["café", "naïve straße – “quoted”", "🙂 ok 🙂", "İyi", "plain", "", "é\x00ñ", "日本"]
    misread = [t.encode().decode("latin-1") for t in plain]
    texts = [*plain, *misread, "cafÃ©", "ðŸ™‚", "Ã©é", "a Ã© b é c Ã±", "\x81", "Ã\x81", "\U0001f642Ã©", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.text for r in rows.withColumn("text", repair_misread_utf8("text")).collect()}
    assert [got[i] for i in range(len(texts))] == [repaired(t) for t in texts]
    assert [got[len(plain) + i] for i in range(len(plain))] == plain


def test_repaired_archive_changes_only_texts(spark, medium_tables):
    before = sorted(map(str, (r.asDict() | {"text": repaired(r.text)} for r in tables.archive(spark, medium_tables).collect())))
    assert before == sorted(map(str, (r.asDict() for r in archive.repair_archive_text(spark, medium_tables).collect())))
