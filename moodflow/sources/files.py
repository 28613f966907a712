"""File readers: raw lines, inferred CSV, the tweet archive, the lexicon file and landed JSON.

Every reader that knows its layout declares a schema, so no job pays for an extra
inference pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import strip_whitespace
from moodflow.functions.time import ARCHIVE_TIME_FORMAT, parse_archive_time
from moodflow.sources import schemas

# CSV dialect of the archive and corpora: '"' quotes and doubles itself; outer
# spaces are data; times carry their UTC offset.  An explicit LF record
# separator also stops the reader from turning CR LF inside quotes into LF.
CSV_OPTIONS = {
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": ARCHIVE_TIME_FORMAT,
    "timeZone": "UTC",
}


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per LF-terminated line, outer white space stripped; blank lines kept as ''."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(strip_whitespace("value").alias("text"))


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV with inferred types and positional names _c0, _c1, ...

    Records may span lines inside quotes.  Inference costs one extra pass; prefer
    a declared schema where the layout is known.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("header", "false")
        .option("inferSchema", "true")
        .csv(path)
    )


def scan_tweet_archive(
    spark: SparkSession, path: str, encoding: str = "UTF-8", header: bool = False
) -> DataFrame:
    """The 7-field archive CSV with a declared schema; created_at parsed as UTC.

    Quoted fields may hold line breaks.  Impossible or missing times give NULL and
    the row is kept.  A multi-line CSV file is read by one task, so an archive
    should be kept as many files (each append adds its own).
    """
    raw = (
        spark.read.schema(schemas.ARCHIVE_TEXT)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("header", str(header).lower())
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.withColumn("created_at", parse_archive_time("created_at"))


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """A 'word<TAB>score' file as (line_no, entry) rows, line numbers from 1.

    The file is read whole (a lexicon is a small side input) so lines keep their order.
    """
    whole = spark.read.text(path, wholetext=True)
    # A final line break ends the last line; it does not start an empty one.
    value = F.col("value")
    body = F.when(value.endswith("\n"), F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value)
    lines = whole.select(F.posexplode(F.split(body, "\n")).alias("pos", "entry"))
    return lines.select(
        (F.col("pos") + 1).cast("long").alias("line_no"),
        F.regexp_replace("entry", "\r$", "").alias("entry"),
    )


def load_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """A 'word<TAB>score' file parsed into one score per word (the latest line wins)."""
    from moodflow.operators.lexicon import load_lexicon

    return load_lexicon(read_lexicon_file(spark, path))


def ingest_tweet_feed(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed tweets from JSON lines with the declared nested schema.

    Timestamps are ISO-8601 strings; values without an offset are read as UTC.
    With ``streaming=True`` the folder is read incrementally; the caller's
    checkpoint records which files were read.
    """
    options = {"timeZone": "UTC", "mode": "PERMISSIVE"}
    if streaming:
        reader = spark.readStream.schema(schemas.FEED).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.json(path)
    return spark.read.schema(schemas.FEED).options(**options).json(path)


TRAINING_FILE_SCHEMA = (
    "code string, post_id bigint, posted_at string, query string, screen_name string, text string"
)


def scan_training_file(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1", header: bool = False
) -> DataFrame:
    """A raw labelled-posts CSV (code, post_id, posted_at, query, screen_name, text).

    Such files are usually Latin-1; the code stays text so off-list values such
    as ' 4' or '4.0' survive for the quality checks.
    """
    return (
        spark.read.schema(TRAINING_FILE_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("header", str(header).lower())
        .option("encoding", encoding)
        .csv(path)
    )
