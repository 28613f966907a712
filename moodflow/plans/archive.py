"""Keeping the archive in step with the feed: merge by post id, and compare the two sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import repair_misread_utf8
from moodflow.functions.time import parse_archive_time, utc_day
from moodflow.operators import tweets as tw
from moodflow.sources import schemas, sinks, tables
from moodflow.sources.storage import work_dir


def merge_into_archive(target: DataFrame, source: DataFrame) -> DataFrame:
    """One row per id of either side: the source row when the source has the id.

    Ids only in the target keep the row with the greatest retweet_count, then
    favorite_count.  Both sides are unioned and reduced by one aggregate on id,
    so each row crosses the shuffle once and a heavily repeated id is reduced
    map-side first.  Merging the same source again gives the same table.
    """
    cols = schemas.ARCHIVE_COLUMNS
    rank_target = F.struct(F.lit(0).alias("side"), F.col("retweet_count").alias("a"),
                           F.col("favorite_count").alias("b"))
    rank_source = F.struct(F.lit(1).alias("side"), F.col("retweet_count").alias("a"),
                           F.col("favorite_count").alias("b"))
    both = target.select(*cols, rank_target.alias("_rank")).unionByName(
        source.select(*cols, rank_source.alias("_rank"))
    )
    others = [c for c in cols if c != "id"]
    merged = both.groupBy("id").agg(
        F.max_by(F.struct(*others, F.col("_rank.side").alias("_side")), F.col("_rank")).alias("_row")
    )
    return merged.select(
        "id", *[F.col(f"_row.{c}").alias(c) for c in others], (F.col("_row._side") == 1).alias("from_feed")
    )


def upsert_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each post's latest feed landing into the archive and write the merged table."""
    target = tables.archive(spark, tables_dir).withColumn("created_at", parse_archive_time("created_at"))
    source = tw.flatten_tweets(tw.dedupe_feed(tables.feed(spark, tables_dir)))
    merged = merge_into_archive(target, source)
    path = out_dir or work_dir(spark, "archive_merged")
    return sinks.store_table(merged, path)


def archive_feed_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation day: distinct ids only in the archive, only in the feed, and in both.

    A post's day comes from the feed when the feed has it, else from the archive's
    parsed time (NULL when unparsable, kept as its own group).
    """
    feed = tables.feed(spark, tables_dir).select(
        "id", utc_day("created_at").alias("feed_day"), F.lit(None).cast("date").alias("archive_day"),
        F.lit(True).alias("in_feed"), F.lit(False).alias("in_archive"),
    )
    archive = tables.archive(spark, tables_dir).select(
        "id", F.lit(None).cast("date").alias("feed_day"),
        utc_day(parse_archive_time("created_at")).alias("archive_day"),
        F.lit(False).alias("in_feed"), F.lit(True).alias("in_archive"),
    )
    per_id = feed.unionByName(archive).groupBy("id").agg(
        F.max("in_feed").alias("in_feed"),
        F.max("in_archive").alias("in_archive"),
        F.max("feed_day").alias("feed_day"),
        F.min("archive_day").alias("archive_day"),
    )
    day = F.when(F.col("in_feed"), F.col("feed_day")).otherwise(F.col("archive_day"))
    return per_id.groupBy(day.alias("day")).agg(
        F.count_if(F.col("in_archive") & ~F.col("in_feed")).alias("only_archive"),
        F.count_if(F.col("in_feed") & ~F.col("in_archive")).alias("only_feed"),
        F.count_if(F.col("in_feed") & F.col("in_archive")).alias("both"),
    )


def repair_archive_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive with texts restored that were read in the wrong encoding, and return it read back."""
    archive = tables.archive(spark, tables_dir)
    repaired = archive.withColumn("text", repair_misread_utf8("text"))
    return sinks.store_table(repaired, out_dir or work_dir(spark, "archive_repaired"))


# DuckDB restatements; the test suite compares each job with its SQL.

_PARSED_DAY = (
    "CASE WHEN regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}') "
    "THEN CAST(timezone('UTC', try_strptime(created_at, '%Y-%m-%d %H:%M:%S%z')) AS DATE) END"
)

RECONCILE_SQL = f"""WITH feed_ids AS (
    SELECT id, CAST(timezone('UTC', max(created_at)) AS DATE) AS day FROM tweet_feed GROUP BY id
),
archive_ids AS (
    SELECT id, min({_PARSED_DAY}) AS day FROM tweet_archive GROUP BY id
),
both_sides AS (
    SELECT coalesce(f.id, a.id) AS id, f.id IS NOT NULL AS in_feed, a.id IS NOT NULL AS in_archive,
           CASE WHEN f.id IS NOT NULL THEN f.day ELSE a.day END AS day
    FROM feed_ids f FULL OUTER JOIN archive_ids a ON a.id = f.id
)
SELECT day, count(*) FILTER (WHERE in_archive AND NOT in_feed) AS only_archive,
       count(*) FILTER (WHERE in_feed AND NOT in_archive) AS only_feed,
       count(*) FILTER (WHERE in_feed AND in_archive) AS both
FROM both_sides GROUP BY day"""
