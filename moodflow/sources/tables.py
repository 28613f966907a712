"""Reading the stored Parquet tables that the jobs start from.

A folder of tables holds one ``<name>.parquet`` per table: ``tweet_feed``,
``tweet_archive``, ``lexicon_lines``, ``training_posts`` and ``saved_searches``.
Parquet carries its own schema, so column pruning and filter pushdown reach the
scan; callers select only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodflow.sources import schemas

FEED = "tweet_feed"
ARCHIVE = "tweet_archive"
LEXICON_LINES = "lexicon_lines"
TRAINING = "training_posts"
SEARCHES = "saved_searches"
EDITED = "edited_landings"

# Declared schemas of the stored tables; any other table is read with the schema in its files.
DECLARED = {
    FEED: schemas.FEED,
    EDITED: schemas.FEED,
    ARCHIVE: schemas.ARCHIVE_TEXT,
    LEXICON_LINES: schemas.LEXICON_LINES,
    TRAINING: schemas.TRAINING_POSTS,
    SEARCHES: schemas.SAVED_SEARCHES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    reader = spark.read.schema(DECLARED[name]) if name in DECLARED else spark.read
    return reader.parquet(table_path(tables_dir, name))


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed posts: id, user{screen_name, name}, created_at, counts, text, lang, fetched_at."""
    return read_table(spark, tables_dir, FEED)


def edited_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings of posts whose authors edited them, in the columns of the feed."""
    return read_table(spark, tables_dir, EDITED)


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived posts with the creation time as stored text."""
    return read_table(spark, tables_dir, ARCHIVE)


def lexicon_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon file as (line_no, entry) rows."""
    return read_table(spark, tables_dir, LEXICON_LINES)


def training_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts: code, post_id, posted_at, query, screen_name, text."""
    return read_table(spark, tables_dir, TRAINING)


def saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword searches: search_id, name, terms, since, until, lang."""
    return read_table(spark, tables_dir, SEARCHES)
