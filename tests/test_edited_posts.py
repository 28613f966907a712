"""Relabelled posts and daily word shifts against plain Python, and label counts from files."""

from __future__ import annotations

from collections import defaultdict

import pytest
from moodflow.operators import lexicon as lx
from moodflow.plans import reports
from moodflow.plans.posts import post_labels
from moodflow.plans.sentiment import feed_lexicon
from moodflow.sources import files, tables


def test_relabelled_posts_differ_between_first_and_latest_landing(spark, small_tables):
    landings = defaultdict(list)
    for edited, table in enumerate((tables.feed, tables.edited_landings)):
        rows = table(spark, small_tables).select("id", "fetched_at", "text")
        for r in lx.label_texts(rows, feed_lexicon(spark, small_tables), carry=["id", "fetched_at"]).collect():
            landings[r.id].append((r.fetched_at, edited, r.sentiment))
    expected = {i: (min(x)[2], max(x)[2]) for i, x in landings.items() if min(x)[2] != max(x)[2]}
    got = reports.relabelled_posts(spark, small_tables).collect()
    assert expected and {r.id: (r.first_sentiment, r.last_sentiment) for r in got} == expected and len(got) == len(expected)


def test_shifts_of_a_day_add_up_to_the_change_of_its_mean(spark, small_tables):
    labels = post_labels(spark, small_tables, ["created_at"]).selectExpr("date(created_at) day", "pos + neg net")
    means = {r.day: r.mean for r in labels.groupBy("day").agg({"net": "avg"}).toDF("day", "mean").collect()}
    shifts = defaultdict(float)
    for r in reports.daily_word_shift(spark, small_tables).collect():
        shifts[r.day] += r["shift"]
    assert shifts
    for day, shift in shifts.items():
        assert shift == pytest.approx(means[day] - max((d, m) for d, m in means.items() if d < day)[1], abs=1e-9)


def test_a_blank_last_lexicon_line_fails(spark, tmp_path):
    (tmp_path / "words.tsv").write_text("good\t2\n\n")
    with pytest.raises(Exception, match="malformed lexicon line 2"):
        files.load_lexicon_file(spark, str(tmp_path / "words.tsv")).collect()
