"""Writers: the CSV archive, text corpora, label counts and plain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.sources import schemas
from moodflow.sources.files import CSV_OPTIONS


def append_tweet_archive(df: DataFrame, path: str, checkpoint: str | None = None):
    """Append the seven archive columns as headerless CSV; never deduplicates.

    Fields holding commas, quotes or line breaks are quoted with quotes doubled,
    NULL is an empty unquoted field and times are written with their UTC offset.
    Appending the same rows twice stores them twice.  A streaming DataFrame is
    appended by a stream that keeps its progress in ``checkpoint`` (see
    ``append_tweet_archive_stream``), and the running query is returned.
    """
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streamed append needs a checkpoint folder")
        return append_tweet_archive_stream(df, path, checkpoint)
    (
        df.select(*schemas.ARCHIVE_COLUMNS)
        .write.mode("append")
        .options(**CSV_OPTIONS)
        .option("header", "false")
        .csv(path)
    )


def append_tweet_archive_stream(df: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start a stream that appends archive rows as CSV files; returns the running query.

    With ``available_now`` the stream reads what has landed and stops; a rerun on
    the same checkpoint only reads files that landed since.

    Streamed and batch appends must go to different folders: a folder written by
    a stream is read through its file log, which does not list batch files.
    """
    writer = (
        df.select(*schemas.ARCHIVE_COLUMNS)
        .writeStream.format("csv")
        .outputMode("append")
        .options(**CSV_OPTIONS)
        .option("header", "false")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def corpus_record(text: str = "text"):
    """A text value as one CSV field, quoted only when it must be.

    A field is wrapped in double quotes, with inner quotes doubled, when it is
    empty or holds a comma, a double quote, CR or LF; otherwise it is written as is
    (outer spaces and a leading '#' included).
    """
    c = F.col(text)
    needs_quotes = (c == "") | c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(c)


def write_text_corpus(df: DataFrame, path: str, column: str = "text") -> None:
    """Overwrite a one-column CSV corpus from the non-NULL values of a text column."""
    records = df.where(F.col(column).isNotNull()).select(corpus_record(column).alias("value"))
    records.write.mode("overwrite").option("lineSep", "\n").text(path)


def write_labelled_corpus(df: DataFrame, path: str) -> None:
    """Overwrite a headerless two-column CSV of (text, polarity)."""
    (
        df.select("text", "polarity")
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("header", "false")
        .csv(path)
    )


def read_labelled_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a labelled corpus back with texts unchanged.

    NULL was written as an unquoted empty field and '' as a quoted one; a NUL
    character as the reader's null marker keeps the two apart (only an unquoted
    empty field becomes NULL).
    """
    return (
        spark.read.schema("text string, polarity string")
        .options(**CSV_OPTIONS)
        .option("nullValue", "\u0000")
        .option("multiLine", "true")
        .option("header", "false")
        .csv(path)
    )


def write_sentiment_counts(df: DataFrame, path: str) -> None:
    """Overwrite one headerless tab-separated file of 'label<TAB>count' lines.

    The input is a label count (a handful of rows), so one output file is cheap.
    """
    df.select("sentiment", "n").coalesce(1).write.mode("overwrite").option("sep", "\t").option(
        "header", "false"
    ).csv(path)


def read_sentiment_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SENTIMENT_COUNTS).option("sep", "\t").option("header", "false").csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet table and return it read back.

    The result depends only on the written files, so later steps do not recompute
    its lineage.  Reading with the written schema skips the job that would open a
    file footer to learn it.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
