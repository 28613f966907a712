"""Per-post views of the feed: one row per distinct post id, from its latest landing.

Scoring runs on every landing before the dedupe, so the shuffle that picks the
latest landing moves a few numbers per post instead of the post text.  A post
landed twice is scored twice (about 6% more work) to save shuffling all text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import lexicon as lx
from moodflow.operators import tweets as tw
from moodflow.plans import sql_fragments as sq
from moodflow.plans.sentiment import feed_lexicon
from moodflow.sources import sinks, tables
from moodflow.sources.storage import work_dir

LABEL_COLUMNS = ["id", "screen_name", "created_at", "lang", "pos", "neg", "n_tokens", "sentiment"]


ATTRIBUTES = ("screen_name", "created_at", "lang")


def feed_attributes(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Feed rows with id, fetched_at, text and the named columns; ``screen_name`` is the author's handle."""
    named = [F.col("user.screen_name").alias(c) if c == "screen_name" else F.col(c) for c in columns]
    return tables.feed(spark, tables_dir).select("id", "fetched_at", *named, "text")


def post_labels(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str] = ATTRIBUTES,
    lexicon: DataFrame | None = None,
) -> DataFrame:
    """Lexicon label of every distinct post (latest landing), with the named feed columns.

    Columns: id, fetched_at, *columns, pos, neg, n_tokens, sentiment.  Each report
    names what it needs, as these columns travel with every text's score.  The
    label is derived after the latest landing is picked, from numbers alone.
    """
    rows = feed_attributes(spark, tables_dir, columns)
    carry = [c for c in rows.columns if c != "text"]
    lexicon = lexicon if lexicon is not None else feed_lexicon(spark, tables_dir)
    labelled = lx.label_texts(rows, lexicon, carry=carry)
    return lx.label_by_ratio(tw.latest_landing(labelled.drop("sentiment"), "id", "fetched_at"))


def tweet_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-post sentiment table (overwriting) and return it read back."""
    labels = post_labels(spark, tables_dir).select(*LABEL_COLUMNS)
    path = out_dir or work_dir(spark, "tweet_labels")
    return sinks.store_table(labels, path)


def latest_features(spark: SparkSession, tables_dir: str, features: dict[str, Column]) -> DataFrame:
    """Compact per-landing features, kept for each post's latest landing.

    The features are computed where the feed is read, so only they (not the
    text) cross the shuffle that picks the latest landing.
    """
    feed = tables.feed(spark, tables_dir)
    rows = feed.select(
        "id",
        "fetched_at",
        F.col("user.screen_name").alias("screen_name"),
        "created_at",
        *[expr.alias(name) for name, expr in features.items()],
    )
    return tw.latest_landing(rows, "id", "fetched_at")


# DuckDB restatement of the per-post table; the test suite compares the job with it.
POST_LABELS_SQL = f"""WITH {sq.post_labels_cte()}
SELECT id, screen_name, created_at, lang, pos, neg, n_tokens, sentiment FROM post_labels"""
