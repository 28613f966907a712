"""Periods in which a hashtag was used far more than usual.

Each hour is calm, when posts use a tag at its usual rate, or part of a burst, when
they use it three times as often.  The hours are divided so that the counts are
likeliest, where every burst must pay for its start.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions import text as tx
from moodflow.functions.time import utc_hour
from moodflow.operators.joins import lookup_join
from moodflow.plans.posts import latest_features
from moodflow.sources import sinks
from moodflow.sources.storage import work_dir

# How many times the usual rate a tag has in a burst.
BURST_RATE = 3

HOUR_SECONDS = 3600


def likeliest_bursts(hours: list[int], used: list[int], posts: list[int], before: list[int], rate: float, start_cost: float) -> list[tuple[int, int, int]]:
    """(first hour, last hour, uses) of each burst of one tag; of equally likely divisions that with the fewest burst hours.

    ``hours`` are those in which the tag was used, in order, with its uses, all
    posts of the hour and all posts before it.  A burst never begins or ends in an
    hour without the tag, so the others only add to the cost of going on.
    """
    gain = math.log(BURST_RATE)
    loss = math.log((1 - rate) / (1 - BURST_RATE * rate))
    # Cost and burst hours so far, against calm throughout, with the bursts as a chain (burst, earlier ones).
    calm: tuple = (0.0, 0, None)
    burst: tuple | None = None
    for i, hour in enumerate(hours):
        own = loss * (posts[i] - used[i]) - gain * used[i]
        opened = (calm[0] + start_cost + own, calm[1] + 1, ((hour, hour, used[i]), calm[2]))
        if burst is not None:
            (first, last, n), earlier = burst[2]
            quiet = loss * (before[i] - before[i - 1] - posts[i - 1])
            longer = (burst[0] + quiet + own, burst[1] + hour - last, ((first, hour, n + used[i]), earlier))
            opened = min(opened, longer, key=lambda s: s[:2])
        burst = opened
        calm = min(calm, burst, key=lambda s: s[:2])
    found, chain = [], calm[2]
    while chain is not None:
        found.append(chain[0])
        chain = chain[1]
    return found[::-1]


def tag_bursts(counts: DataFrame) -> DataFrame:
    """(tag, started_at, ended_at, n_posts) from a stored table (tag, hour, n): posts with the tag in each hour.

    Rows with a null tag hold all posts of the hour.  A tag has one row for each
    hour at most, so what one task gets of it is bounded by the calendar.
    """
    every = counts.where("tag is null")
    n_posts, first, last = every.agg(F.sum("n"), F.min(F.unix_seconds("hour")), F.max(F.unix_seconds("hour"))).first()
    start_cost = math.log((last - first) // HOUR_SECONDS + 1) if n_posts else 0.0
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = every.select("hour", F.col("n").alias("posts"), F.coalesce(F.sum("n").over(running), F.lit(0)).alias("before"))
    row = F.struct((F.unix_seconds("hour") / HOUR_SECONDS).cast("long").alias("hour"), "n", "posts", "before")
    tags = (
        lookup_join(counts.where("tag is not null"), hours, "hour", "inner")
        .groupBy("tag").agg(F.array_sort(F.collect_list(row)).alias("rows"), (F.sum("n") / F.lit(n_posts or 1)).alias("rate"))
        .where(F.col("rate") * BURST_RATE < 1)
    )

    @F.pandas_udf("array<struct<first:long,last:long,n:long>>")
    def bursts(hour: pd.Series, used: pd.Series, posts: pd.Series, before: pd.Series, rate: pd.Series) -> pd.Series:
        return pd.Series([
            likeliest_bursts(*[x.tolist() for x in own], r, start_cost) for *own, r in zip(hour, used, posts, before, rate)
        ], dtype=object)

    found = tags.select("tag", F.explode(bursts("rows.hour", "rows.n", "rows.posts", "rows.before", "rate")).alias("burst"))
    return found.select(
        "tag", F.timestamp_seconds(F.col("burst.first") * HOUR_SECONDS).alias("started_at"),
        F.timestamp_seconds(F.col("burst.last") * HOUR_SECONDS).alias("ended_at"), F.col("burst.n").alias("n_posts"),
    )


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bursts of every hashtag over the distinct posts of the feed."""
    tags = F.coalesce(F.array_distinct(tx.hashtags("text")), F.array().cast("array<string>"))
    posts = latest_features(spark, tables_dir, {"tags": tags}).select(utc_hour("created_at").alias("hour"), "tags")
    # One more row for each post, without a tag, counts all posts of the hour in the same pass.
    uses = posts.select("hour", F.explode(F.array_append("tags", F.lit(None).cast("string"))).alias("tag"))
    counts = uses.groupBy("tag", "hour").agg(F.count(F.lit(1)).alias("n"))
    return tag_bursts(sinks.store_table(counts, work_dir(spark, "tag_hours")))
