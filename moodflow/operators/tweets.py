"""Row-level operators on posts: projection, search filters, text fields, dedupe, samples."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions import text as tx
from moodflow.functions.time import utc_midnight

# The search the collection job runs by default: words or hashtags, any of them.
DEFAULT_TERMS = ("covid", "corona", "#CovidVaccine")
DEFAULT_SINCE = "2022-04-05"
DEFAULT_UNTIL = "2022-04-19"
DEFAULT_LANG = "en"


def flatten_tweets(feed: DataFrame) -> DataFrame:
    """Project nested landed posts to the seven archive columns; NULL user gives NULL names."""
    return feed.select(
        "id",
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.name").alias("name"),
        "created_at",
        "favorite_count",
        "retweet_count",
        "text",
    )


def keyword_condition(terms: Iterable[str], text: str = "text") -> Column:
    return tx.contains_keyword(text, terms)


def date_condition(since: dt.date | str, until: dt.date | str, ts: str = "created_at") -> Column:
    """UTC midnight of ``since`` <= ts < UTC midnight of ``until``; literal bounds push down to scans."""
    c = F.col(ts)
    return (c >= F.lit(utc_midnight(since))) & (c < F.lit(utc_midnight(until)))


def language_condition(lang: str | None, column: str = "lang") -> Column:
    if lang is None:
        return F.lit(True)
    return F.col(column) == F.lit(lang)


def filter_keywords(df: DataFrame, terms: Iterable[str] = DEFAULT_TERMS, text: str = "text") -> DataFrame:
    """Keep rows whose text holds any term as a whole word, ignoring case."""
    return df.where(keyword_condition(terms, text))


def filter_date_range(
    df: DataFrame, since: dt.date | str = DEFAULT_SINCE, until: dt.date | str = DEFAULT_UNTIL,
    ts: str = "created_at",
) -> DataFrame:
    """Keep rows created on UTC days since <= day < until; NULL times are dropped."""
    return df.where(date_condition(since, until, ts))


def filter_language(df: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    """Keep rows whose language metadata equals ``lang`` exactly; detects nothing."""
    return df.where(F.col("lang") == F.lit(lang))


def search(
    df: DataFrame,
    terms: Iterable[str] = DEFAULT_TERMS,
    since: dt.date | str = DEFAULT_SINCE,
    until: dt.date | str = DEFAULT_UNTIL,
    lang: str | None = DEFAULT_LANG,
) -> DataFrame:
    """All three search filters together; the cheap date and language tests go first."""
    return df.where(date_condition(since, until) & language_condition(lang) & keyword_condition(terms))


def extract_text(df: DataFrame, column: str | int = "text", keep: Iterable[str] = ()) -> DataFrame:
    """The text column (by name or position) as a string with each LF turned into a space."""
    name = df.columns[column] if isinstance(column, int) else column
    return df.select(*keep, F.regexp_replace(F.col(name).cast("string"), "\n", " ").alias("text"))


def fill_missing_text(df: DataFrame, text: str = "text", line_mode: bool = False) -> DataFrame:
    """NULL text becomes 'None'; in line mode an empty text becomes the placeholder sentence."""
    c = F.coalesce(F.col(text), F.lit(tx.NULL_TEXT))
    if line_mode:
        c = F.when(c == "", F.lit(tx.BLANK_LINE_PLACEHOLDER)).otherwise(c)
    return df.withColumn(text, c)


def polarity(code: str | Column = "code") -> Column:
    """'0' is negative, '4' positive, anything else (NULL too) neutral; codes compare as text."""
    c = (F.col(code) if isinstance(code, str) else code).cast("string")
    return F.when(c == "0", "negative").when(c == "4", "positive").otherwise("neutral")


def decode_polarity(
    df: DataFrame, code: str | int = "code", keep: Iterable[str | int] = ("post_id", "text")
) -> DataFrame:
    """Keep the given columns and add polarity decoded from the code.

    Columns may be named or given by position, as for a raw CSV read with _c0, _c1, ...
    """
    def name(c: str | int) -> str:
        return df.columns[c] if isinstance(c, int) else c

    return df.select(*[name(k) for k in keep], polarity(name(code)).alias("polarity"))


def latest_landing(df: DataFrame, key: str = "id", order: str = "fetched_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, all columns kept.

    The aggregate has a map-side partial step, so a post landed many times costs
    one row per task before the shuffle.  Each column is picked on its own: those
    that the caller does not use are never read, and where only numbers and times
    are used the aggregate is hashed (strings make it a sort aggregate).  Rows tied
    on (key, order) must be identical copies, which the feed guarantees.
    """
    others = [c for c in df.columns if c not in (key, order)]
    latest = df.groupBy(key).agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in others])
    return latest.select(*df.columns)


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """The latest landing of every post."""
    return latest_landing(feed, "id", "fetched_at")


def head_rows(df: DataFrame, order_by: str | list[str] = "id", n: int = 10) -> DataFrame:
    """The first ``n`` rows by an explicit order key (a distributed top-n, no global sort)."""
    keys = [order_by] if isinstance(order_by, str) else order_by
    return df.orderBy(*keys).limit(n)


def summarize_corpus(df: DataFrame, order_by: str = "id", created: str = "created_at") -> DataFrame:
    """Row count and the creation value of the last row by the order key (not the latest time)."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.col(created), F.col(order_by)).alias("last_created_at"),
    )


def sample_by_key(df: DataFrame, fractions: dict[str, float], key: str, id_col: str, seed: int) -> DataFrame:
    """A reproducible stratified sample: each row is kept by a hash of its id and the seed.

    The decision depends only on the row's id, so it does not change with
    partitioning, task retries or reruns; each stratum keeps about its fraction.
    """
    bucket = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1_000_000)).cast("double") / 1_000_000
    threshold = F.lit(0.0)
    for value, frac in fractions.items():
        threshold = F.when(F.col(key) == F.lit(value), F.lit(float(frac))).otherwise(threshold)
    return df.where(bucket < threshold)

