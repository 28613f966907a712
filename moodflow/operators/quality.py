"""Data-quality checks: a reason per row (first failing check wins), NULL when the row is fine.

Repeated rows are found by one aggregate over all columns, which reduces the
copies of a row map-side; a row repeated a billion times costs one counter per
task, and the copies are reported as a count instead of being re-expanded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions import text as tx
from moodflow.functions.time import UTC_ARCHIVE_TIME_PATTERN, parse_archive_time
from moodflow.operators.lexicon import MATCHABLE_WORD

VALID_CODES = ("0", "2", "4")


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition holds, else NULL."""
    out = F.lit(None).cast("string")
    for name, failed in reversed(list(checks)):
        out = F.when(failed, F.lit(name)).otherwise(out)
    return out


def feed_reason(df: DataFrame) -> Column:
    return first_failure(
        [
            ("no_user", F.col("user").isNull() | F.col("user.screen_name").isNull()),
            ("no_text", tx.is_blank("text")),
            ("future_created", F.col("created_at") > F.col("fetched_at")),
            ("no_lang", F.col("lang").isNull() | (F.col("lang") == "und")),
        ]
    )


def archive_time_is_bad(created: str = "created_at") -> Column:
    """NULL, or not a real time written as 'YYYY-MM-DD HH:MM:SS+00:00'."""
    c = F.col(created)
    return F.coalesce(~c.rlike(UTC_ARCHIVE_TIME_PATTERN) | parse_archive_time(c).isNull(), F.lit(True))


def with_repeats(df: DataFrame, reason: Column) -> DataFrame:
    """Distinct rows with ``copies`` and their reason; identical rows past the first are 'repeat'.

    Output: every input column, reason (NULL when valid), copies (how many input
    rows this output row stands for).  A distinct row that passes the other
    checks yields a valid row (copies 1) and, if repeated, a 'repeat' row with
    the remaining copies.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_reason", reason)
    valid = F.struct(F.lit(None).cast("string").alias("reason"), F.lit(1).cast("long").alias("copies"))
    repeat = F.struct(F.lit("repeat").alias("reason"), (F.col("_n") - 1).alias("copies"))
    failed = F.struct(F.col("_reason").alias("reason"), F.col("_n").alias("copies"))
    parts = (
        F.when(F.col("_reason").isNotNull(), F.array(failed))
        .when(F.col("_n") > 1, F.array(valid, repeat))
        .otherwise(F.array(valid))
    )
    return grouped.select(*cols, F.explode(parts).alias("_part")).select(*cols, "_part.reason", "_part.copies")


def reason_counts(checked: DataFrame) -> DataFrame:
    """Rows per reason, valid rows under 'ok'."""
    reason = F.coalesce(F.col("reason"), F.lit("ok")).alias("reason")
    if "copies" in checked.columns:
        return checked.groupBy(reason).agg(F.sum("copies").cast("long").alias("n"))
    return checked.groupBy(reason).agg(F.count(F.lit(1)).alias("n"))


def training_reason() -> Column:
    return first_failure(
        [
            ("bad_code", F.col("code").isNull() | ~F.col("code").isin(*VALID_CODES)),
            ("no_text", tx.is_blank("text")),
        ]
    )


def archive_reason() -> Column:
    return first_failure([("bad_time", archive_time_is_bad()), ("no_text", tx.is_blank("text"))])


def lexicon_audit(lines: DataFrame) -> DataFrame:
    """Lexicon words listed more than once or unable to match a normalized token.

    Lines are parsed as the lexicon loader parses them (a malformed line fails).
    """
    parts = F.split(F.col("entry"), "\t", -1)
    score_text = tx.strip_whitespace(F.element_at(parts, 2))
    well_formed = (F.size(parts) == 2) & score_text.rlike(r"^[+-]?[0-9]+$")
    parsed = lines.select(
        "line_no",
        F.when(well_formed, F.element_at(parts, 1))
        .otherwise(F.raise_error(F.concat(F.lit("malformed lexicon line "), F.col("line_no").cast("string"))))
        .alias("word"),
        F.when(well_formed, score_text.cast("int")).alias("score"),
    )
    per_word = parsed.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("score", "line_no").alias("first_score"),
        F.max_by("score", "line_no").alias("final_score"),
    ).withColumn("matchable", F.col("word").rlike(MATCHABLE_WORD))
    return per_word.where((F.col("n_lines") > 1) | ~F.col("matchable"))
