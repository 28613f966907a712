"""How posts gather likes with age, and how accounts post in sittings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions.time import utc_hour
from moodflow.plans import sql_fragments as sq
from moodflow.plans.posts import post_labels
from moodflow.sources import tables

# Ages in hours at which posts are compared.
AGES = (1, 6, 24)

# An account that is silent for so many minutes begins a new session with its next post.
SESSION_GAP = 30

_HOUR = 3_600_000_000


def engagement_at_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post, the likes known 1, 6 and 24 hours after its creation; NULL where none were known yet.

    Known are those of the latest landing up to that age that has a number of likes.
    At equal times a landing of an edited post counts rather than one of the feed.
    """
    columns = ["id", "created_at", "fetched_at", "favorite_count"]
    landings = tables.feed(spark, tables_dir).select(*columns, F.lit(0).alias("edited")).union(
        tables.edited_landings(spark, tables_dir).select(*columns, F.lit(1).alias("edited"))
    )
    landed = F.unix_micros("fetched_at")
    # Time and source in one number, so that a post's landings are reduced by hashing before they are shuffled.
    rows = landings.select("id", "favorite_count", (landed - F.unix_micros("created_at")).alias("age"), (landed * 2 + F.col("edited")).alias("place"))

    def likes(hours: int):
        known = F.col("favorite_count").isNotNull() & (F.col("age") <= hours * _HOUR)
        return F.max_by("favorite_count", F.when(known, F.col("place"))).alias(f"likes_{hours}h")

    return rows.groupBy("id").agg(*[likes(hours) for hours in AGES])


def sessions(posts: DataFrame) -> DataFrame:
    """Sessions of ``posts`` (screen_name, created_at, id, net): screen_name, started_at, ended_at, n_posts and mood_change.

    ``mood_change`` is the net score of the last post less that of the first.  An
    account's posts are first put together within each hour, which leaves three
    stretches an hour at most; only those are brought to one place for the whole account.
    """
    gap = SESSION_GAP * 60_000_000

    def numbered(rows: DataFrame, key: list, start: str, end: str, order: list) -> DataFrame:
        ordered = Window.partitionBy(*key).orderBy(*order)
        pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(ordered))
        opened = rows.withColumn("opens", F.when(pause >= gap, 1).otherwise(0))
        return opened.withColumn("number", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))

    hourly = posts.where("screen_name is not null").withColumn("hour", utc_hour("created_at"))
    at = F.struct("created_at", "id")
    stretches = numbered(hourly, ["screen_name", "hour"], "created_at", "created_at", ["created_at", "id"]).groupBy("screen_name", "hour", "number").agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("n_posts"),
        F.min_by("net", at).alias("first_net"), F.max_by("net", at).alias("last_net"),
    ).drop("number")
    return numbered(stretches, ["screen_name"], "started_at", "ended_at", ["started_at"]).groupBy("screen_name", "number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_posts").alias("n_posts"),
        (F.max_by("last_net", "started_at") - F.min_by("first_net", "started_at")).alias("mood_change"),
    ).drop("number")


def posting_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's posts grouped into sessions, with the change of mood within each."""
    labels = post_labels(spark, tables_dir, ["screen_name", "created_at"])
    return sessions(labels.select("screen_name", "created_at", "id", (F.col("pos") + F.col("neg")).alias("net")))


# DuckDB restatements; the test suite compares each job with its SQL.

_LIKES = ", ".join(
    f"""(SELECT arg_max(favorite_count, epoch_us(fetched_at) * 2 + edited) FROM landings l
    WHERE l.id = p.id AND favorite_count IS NOT NULL AND fetched_at - created_at <= INTERVAL {h} HOUR) AS likes_{h}h"""
    for h in AGES
)

ENGAGEMENT_AT_AGE_SQL = f"""WITH landings AS (
    SELECT id, created_at, fetched_at, favorite_count, 0 AS edited FROM tweet_feed
    UNION ALL SELECT id, created_at, fetched_at, favorite_count, 1 FROM edited_landings
)
SELECT id, {_LIKES} FROM (SELECT DISTINCT id FROM landings) p"""

POSTING_SESSIONS_SQL = f"""WITH {sq.post_labels_cte()},
gaps AS (
    SELECT *, coalesce(created_at - lag(created_at) OVER account >= INTERVAL {SESSION_GAP} MINUTE, true) AS opens
    FROM post_labels WHERE screen_name IS NOT NULL WINDOW account AS (PARTITION BY screen_name ORDER BY created_at, id)
),
numbered AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY screen_name ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS number FROM gaps
)
SELECT screen_name, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS n_posts,
       last(pos + neg ORDER BY created_at, id) - first(pos + neg ORDER BY created_at, id) AS mood_change
FROM numbered GROUP BY screen_name, number"""
