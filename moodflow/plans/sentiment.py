"""Lexicon sentiment jobs over the stored tables, and the step-by-step views they are built from.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that store
results write under ``out_dir``, or under a fresh folder in the session's shared
checkpoint folder when none is given, and return what they wrote read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import lexicon as lx
from moodflow.operators import text as txo
from moodflow.operators import tweets as tw
from moodflow.sources import sinks, tables
from moodflow.plans import sql_fragments as sq
from moodflow.sources.storage import work_dir


def feed_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored lexicon, parsed, with negators flipped."""
    return lx.prepared_lexicon(tables.lexicon_lines(spark, tables_dir))


def lexicon_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count feed rows labelled Positive, Negative or Neutral by the lexicon.

    Every landing counts, repeats included; NULL text is scored as 'None'.  The
    counts are stored as a tab-separated file and returned as read back.
    """
    feed = tables.feed(spark, tables_dir).select("text")
    counts = lx.count_sentiments(lx.label_texts(feed, feed_lexicon(spark, tables_dir)))
    path = out_dir or work_dir(spark, "lexicon_sentiment")
    sinks.write_sentiment_counts(counts, path)
    return sinks.read_sentiment_counts(spark, path)


def write_sentiment_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the feed's lexicon label counts as one tab-separated file and read it back."""
    return lexicon_sentiment(spark, tables_dir, out_dir)


def archive_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon label counts over every archive row, repeats included."""
    archive = tables.archive(spark, tables_dir).select("text")
    return lx.count_sentiments(lx.label_texts(archive, feed_lexicon(spark, tables_dir)))


def load_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One score per lexicon word; the latest line wins; a malformed line fails the job."""
    return lx.load_lexicon(tables.lexicon_lines(spark, tables_dir))


def flip_negators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed lexicon with the negators' own scores negated."""
    return feed_lexicon(spark, tables_dir)


def fill_missing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed text with NULL turned into 'None' (CSV mode: empty text stays empty)."""
    feed = tables.feed(spark, tables_dir).select("id", "fetched_at", "text")
    return tw.fill_missing_text(feed)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned feed text, one row per landing."""
    feed = tw.fill_missing_text(tables.feed(spark, tables_dir).select("id", "fetched_at", "text"))
    return txo.clean_text(feed).select("id", "fetched_at", "clean")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed tokens with positions; a text with no tokens keeps one NULL row."""
    return txo.tokenize(clean_text(spark, tables_dir), ["id", "fetched_at"]).select(
        "id", "fetched_at", F.col("position").cast("int").alias("position"), "token"
    )


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed tokens with their normalized words."""
    return txo.normalize_tokens(tokenize(spark, tables_dir))


def lookup_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed tokens with words and lexicon scores."""
    return lx.lookup_scores(normalize_tokens(spark, tables_dir), feed_lexicon(spark, tables_dir)).select(
        "id", "fetched_at", "position", "token", "word", F.col("score").cast("int").alias("score")
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pos, neg and n_tokens of every feed row."""
    feed = tables.feed(spark, tables_dir).select("id", "fetched_at", "text")
    labelled = lx.label_texts(feed, feed_lexicon(spark, tables_dir), carry=["id", "fetched_at"])
    return labelled.select("id", "fetched_at", "pos", "neg", "n_tokens")


def label_by_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's scores and lexicon label."""
    feed = tables.feed(spark, tables_dir).select("id", "fetched_at", "text")
    return lx.label_texts(feed, feed_lexicon(spark, tables_dir), carry=["id", "fetched_at"])



# DuckDB restatements of the jobs above; the test suite compares each job with its SQL.

FEED_LABEL_COUNTS_SQL = f"""WITH {sq.LEXICON_CTE},
{sq.feed_rows_cte()},
{sq.scored_rows_cte("feed_rows", "")}
SELECT sentiment, count(*) AS n FROM doc_scores GROUP BY sentiment"""

ARCHIVE_LABEL_COUNTS_SQL = f"""WITH {sq.LEXICON_CTE},
archive_rows AS (SELECT row_number() OVER () AS rid, text FROM tweet_archive),
{sq.scored_rows_cte("archive_rows", "")}
SELECT sentiment, count(*) AS n FROM doc_scores GROUP BY sentiment"""

PARSED_LEXICON_SQL = f"""WITH {sq.LEXICON_CTE}
SELECT word, score FROM lexicon"""

FLIPPED_LEXICON_SQL = f"""WITH {sq.LEXICON_CTE}
SELECT word, score FROM flipped"""

FILLED_TEXT_SQL = """SELECT id, fetched_at, coalesce(text, 'None') AS text FROM tweet_feed"""

CLEANED_TEXT_SQL = f"""SELECT id, fetched_at, {sq.clean_sql("coalesce(text, 'None')")} AS clean FROM tweet_feed"""

_TOKENS_CTE = f"""cleaned AS (
    SELECT row_number() OVER () AS rid, id, fetched_at,
           regexp_extract_all({sq.clean_sql("coalesce(text, 'None')")}, '[^{sq.WS}]+') AS toks
    FROM tweet_feed
),
token_rows AS (
    SELECT rid, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token
    FROM cleaned
),
tokens AS (
    SELECT c.id, c.fetched_at, t.position, t.token
    FROM cleaned c LEFT JOIN token_rows t ON t.rid = c.rid
)"""

FEED_TOKENS_SQL = f"""WITH {_TOKENS_CTE}
SELECT id, fetched_at, position, token FROM tokens"""

FEED_WORDS_SQL = f"""WITH {_TOKENS_CTE}
SELECT id, fetched_at, position, token, lower(regexp_extract(token, '^#?[a-zA-Z_]*')) AS word FROM tokens"""

FEED_WORD_SCORES_SQL = f"""WITH {sq.LEXICON_CTE}, {_TOKENS_CTE},
words AS (
    SELECT id, fetched_at, position, token, lower(regexp_extract(token, '^#?[a-zA-Z_]*')) AS word FROM tokens
)
SELECT w.id, w.fetched_at, w.position, w.token, w.word, CAST(coalesce(m.score, 0) AS INTEGER) AS score
FROM words w LEFT JOIN matchable m ON m.word = w.word"""

FEED_ROW_SCORES_SQL = f"""WITH {sq.LEXICON_CTE},
{sq.feed_rows_cte()},
{sq.scored_rows_cte("feed_rows", "id, fetched_at")}
SELECT id, fetched_at, pos, neg, n_tokens FROM doc_scores"""

FEED_ROW_LABELS_SQL = f"""WITH {sq.LEXICON_CTE},
{sq.feed_rows_cte()},
{sq.scored_rows_cte("feed_rows", "id, fetched_at")}
SELECT id, fetched_at, pos, neg, n_tokens, sentiment FROM doc_scores"""
