"""Data-quality jobs: split inputs into clean rows and a quarantine with reasons.

Each job makes one pass over its input and writes one folder partitioned by
status: ``<out>/status=clean`` is the clean table and ``<out>/status=quarantine``
the quarantine, whose rows carry their reason.  Each folder reads as a table on
its own.  The returned DataFrame is read from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.time import parse_archive_time
from moodflow.operators import quality as q
from moodflow.sources import sinks, tables
from moodflow.sources.storage import work_dir


def _write_by_reason(spark: SparkSession, checked: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    path = out_dir or work_dir(spark, job)
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    return sinks.store_table(checked.withColumn("status", status), path, partition_by=["status"])


def validate_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per feed row: id, fetched_at and the first failed check (NULL when valid)."""
    feed = tables.feed(spark, tables_dir)
    checked = feed.withColumn("reason", q.feed_reason(feed))
    stored = _write_by_reason(spark, checked, "feed_quality", out_dir)
    return stored.select("id", "fetched_at", "reason")


def validate_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive rows per reason: bad_time, no_text, repeat, or ok."""
    archive = tables.archive(spark, tables_dir)
    checked = q.with_repeats(archive, q.archive_reason()).withColumn(
        "created_at_utc", parse_archive_time("created_at")
    )
    stored = _write_by_reason(spark, checked, "archive_quality", out_dir)
    return q.reason_counts(stored)


def validate_training_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training rows per reason: bad_code, no_text, repeat, or ok."""
    posts = tables.training_posts(spark, tables_dir)
    checked = q.with_repeats(posts, q.training_reason())
    stored = _write_by_reason(spark, checked, "training_quality", out_dir)
    return q.reason_counts(stored)


def lexicon_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon words listed on several lines or unable to match any normalized token."""
    return q.lexicon_audit(tables.lexicon_lines(spark, tables_dir))


# DuckDB restatements; the test suite compares each job with its SQL.

_WS = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

FEED_REASONS_SQL = f"""SELECT id, fetched_at,
    CASE WHEN "user" IS NULL OR "user".screen_name IS NULL THEN 'no_user'
         WHEN text IS NULL OR regexp_full_match(text, '[{_WS}]*') THEN 'no_text'
         WHEN created_at > fetched_at THEN 'future_created'
         WHEN lang IS NULL OR lang = 'und' THEN 'no_lang' END AS reason
FROM tweet_feed"""

ARCHIVE_REASON_COUNTS_SQL = f"""WITH groups AS (
    SELECT *, count(*) AS n,
        CASE WHEN created_at IS NULL
                  OR NOT regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}')
                  OR try_strptime(created_at, '%Y-%m-%d %H:%M:%S%z') IS NULL THEN 'bad_time'
             WHEN text IS NULL OR regexp_full_match(text, '[{_WS}]*') THEN 'no_text' END AS reason
    FROM tweet_archive GROUP BY ALL
)
SELECT reason, CAST(sum(n) AS BIGINT) AS n FROM (
    SELECT coalesce(reason, 'ok') AS reason, CASE WHEN reason IS NULL THEN 1 ELSE n END AS n FROM groups
    UNION ALL
    SELECT 'repeat', n - 1 FROM groups WHERE reason IS NULL AND n > 1
) GROUP BY reason"""

TRAINING_REASON_COUNTS_SQL = f"""WITH groups AS (
    SELECT *, count(*) AS n,
        CASE WHEN code IS NULL OR code NOT IN ('0', '2', '4') THEN 'bad_code'
             WHEN text IS NULL OR regexp_full_match(text, '[{_WS}]*') THEN 'no_text' END AS reason
    FROM training_posts GROUP BY ALL
)
SELECT reason, CAST(sum(n) AS BIGINT) AS n FROM (
    SELECT coalesce(reason, 'ok') AS reason, CASE WHEN reason IS NULL THEN 1 ELSE n END AS n FROM groups
    UNION ALL
    SELECT 'repeat', n - 1 FROM groups WHERE reason IS NULL AND n > 1
) GROUP BY reason"""

LEXICON_AUDIT_SQL = """WITH parsed AS (
    SELECT line_no, string_split(entry, chr(9))[1] AS word,
           CAST(trim(string_split(entry, chr(9))[2]) AS INTEGER) AS score
    FROM lexicon_lines
)
SELECT word, count(*) AS n_lines, CAST(arg_min(score, line_no) AS INTEGER) AS first_score,
       CAST(arg_max(score, line_no) AS INTEGER) AS final_score,
       regexp_full_match(word, '#?[a-z_]+') AS matchable
FROM parsed GROUP BY word
HAVING count(*) > 1 OR NOT regexp_full_match(word, '#?[a-z_]+')"""
