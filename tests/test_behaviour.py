"""Likes by age and posting sessions against SQL, and sessions that cross hours."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows
from moodflow.plans import behaviour


@pytest.mark.parametrize(
    "job,sql",
    [(behaviour.engagement_at_age, behaviour.ENGAGEMENT_AT_AGE_SQL), (behaviour.posting_sessions, behaviour.POSTING_SESSIONS_SQL)],
)
def test_job_matches_its_sql(spark, medium_tables, job, sql):
    assert_same_rows(job(spark, medium_tables), sql, medium_tables)


def test_a_session_goes_on_until_a_pause_of_half_an_hour(spark):
    # Posts made up for the test: minutes after ten o'clock and net scores.
    ten = dt.datetime(2022, 4, 5, 10, tzinfo=dt.timezone.utc)
    posts = [(0, 5), (29, 0), (58, -1), (87, 2), (117, 1), (117, 4), (146, 7), (300, 3)]
    rows = [("a", ten + dt.timedelta(minutes=m), i, net) for i, (m, net) in enumerate(posts)] + [(None, ten, 99, 1), ("b", ten, 98, 1)]
    got = behaviour.sessions(spark.createDataFrame(rows, "screen_name string, created_at timestamp, id long, net long")).collect()
    minutes = sorted((r.screen_name, round((r.started_at - got[0].started_at).total_seconds() / 60), r.n_posts, r.mood_change) for r in got)
    first = min(m for n, m, *_ in minutes if n == "a")
    assert [(n, m - first, k, c) for n, m, k, c in minutes] == [("a", 0, 4, -3), ("a", 117, 3, 6), ("a", 300, 1, 0), ("b", 0, 1, 0)]
