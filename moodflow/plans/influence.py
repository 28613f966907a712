"""Accounts ranked by the attention that mentions bring them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions import text as tx
from moodflow.plans.posts import latest_features
from moodflow.sources import sinks
from moodflow.sources.storage import work_dir

# Share of steps at which a reader follows a link instead of going to any account.
FOLLOW = 0.85

# Passes end when no account's influence grows by more than this share of it; all later passes add at most six times as much.
PRECISION = 1e-4

# Passes between two looks at how much influence still grows.
PASSES_PER_LOOK = 4


def mention_links(posts: DataFrame) -> DataFrame:
    """(source, target) of ``posts`` (screen_name, handles): who mentions whom, once; nobody links to themselves."""
    pairs = posts.select(F.col("screen_name").alias("source"), F.explode("handles").alias("target"))
    return pairs.where("source != target").distinct()


def _follow(state: DataFrame, weighted: DataFrame) -> DataFrame:
    """``state`` (account, total, arrived) after readers have followed one more link.

    Both sides are shuffled: a broadcast would bring all accounts to the driver, once for each pass.
    """
    moving = state.where("arrived > 0").select(F.col("account").alias("source"), "arrived").hint("merge")
    moved = weighted.join(moving, "source")
    arrivals = moved.select(F.col("target").alias("account"), F.lit(0.0).alias("total"), (F.col("arrived") * F.col("part")).alias("arrived"))
    kept = state.select("account", "total", F.lit(0.0).alias("arrived"))
    summed = kept.union(arrivals).groupBy("account").agg(F.sum("total").alias("total"), F.sum("arrived").alias("arrived"))
    return summed.select("account", (F.col("total") + F.col("arrived")).alias("total"), "arrived")


def influence(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """``accounts`` (screen_name) with n_mentioned_by and influence, the long-run share of a reader's visits.

    Accounts without links and the steps that follow no link both lead anywhere
    with equal chance.  So shares are in proportion to 1 plus what arrives over one
    link, over two, and so on, and are scaled to a sum of 1 at the end.  A pass
    follows one more link.  What arrives at an account is summed in each task
    before it is shuffled, so very well-known accounts stay cheap.  Accounts are
    numbered, and each pass is stored, so that passes move little and plans stay short.
    """
    spark = accounts.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        return sinks.store_table(table, work_dir(spark, name))

    numbered = stored(accounts.select("screen_name", F.monotonically_increasing_id().alias("account")), "accounts").hint("merge")
    by_number = links.select(F.col("source").alias("screen_name"), F.col("target").alias("other")).join(numbered, "screen_name")
    by_number = by_number.select(F.col("account").alias("source"), F.col("other").alias("screen_name")).join(numbered, "screen_name")
    pairs = stored(by_number.select("source", F.col("account").alias("target")), "mention_pairs")
    degrees = pairs.groupBy("source").agg(F.count(F.lit(1)).alias("n_links")).hint("merge")
    weighted = stored(pairs.join(degrees, "source").select("source", "target", (FOLLOW / F.col("n_links")).alias("part")), "mention_links")
    state = numbered.select("account", F.lit(1.0).alias("total"), F.lit(1.0).alias("arrived"))
    growth = 1.0
    while growth > PRECISION:
        for _ in range(PASSES_PER_LOOK):
            state = stored(_follow(state, weighted), "influence")
        whole, growth = state.agg(F.sum("total"), F.coalesce(F.max(F.col("arrived") / F.col("total")), F.lit(0.0))).first()
    known_by = pairs.groupBy(F.col("target").alias("account")).agg(F.count(F.lit(1)).alias("n_mentioned_by")).hint("merge")
    return state.join(known_by, "account", "left").join(numbered, "account").select(
        "screen_name", F.coalesce("n_mentioned_by", F.lit(0)).alias("n_mentioned_by"), (F.col("total") / F.lit(whole)).alias("influence")
    )


def mention_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account that posts or is mentioned, with its influence by the mentions in each post's latest landing."""
    posts = latest_features(spark, tables_dir, {"handles": F.array_distinct(tx.mentions("text"))}).select("screen_name", "handles")
    posts = sinks.store_table(posts.withColumn("handles", F.coalesce("handles", F.array().cast("array<string>"))).distinct(), work_dir(spark, "mentions"))
    named = posts.select(F.explode(F.array_append("handles", F.col("screen_name"))).alias("screen_name"))
    accounts = named.where("screen_name is not null").distinct()
    return influence(accounts, mention_links(posts))
