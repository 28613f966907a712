"""Declared schemas: no reader in this package infers types except where asked to."""

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

# A landed post as the search feed delivers it.
FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user", USER),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The seven archive columns, with the creation time parsed.
ARCHIVE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

# The archive as stored in CSV: the creation time stays text until parsed.
ARCHIVE_TEXT = T.StructType(
    [f if f.name != "created_at" else T.StructField("created_at", T.StringType()) for f in ARCHIVE.fields]
)

ARCHIVE_COLUMNS = [f.name for f in ARCHIVE.fields]

LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("score", T.IntegerType()),
    ]
)

SENTIMENT_COUNTS = T.StructType(
    [
        T.StructField("sentiment", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

# The stored tables the jobs start from, as declared schemas: reading with a
# schema checks the files against it and skips the job that would otherwise
# open a file footer to learn the types.
LEXICON_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("entry", T.StringType()),
    ]
)

TRAINING_POSTS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("posted_at", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SAVED_SEARCHES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("terms", T.ArrayType(T.StringType())),
        T.StructField("since", T.DateType()),
        T.StructField("until", T.DateType()),
        T.StructField("lang", T.StringType()),
    ]
)
