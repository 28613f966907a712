"""Lexicon sentiment: parse the lexicon, look words up, score texts and label them.

The scoring plan is

    text -> clean -> explode tokens -> normalize -> broadcast lookup (left join)
         -> per-row sums (partial aggregate in the task, one row per text shuffled)
         -> label

All steps are native expressions, so no row leaves the JVM.  Tokens of one text
are generated in one task, so the map-side partial aggregate already holds each
text's complete sums and only one small row per text crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions import text as tx
from moodflow.operators.grouping import group_carrying
from moodflow.operators.joins import MAX_BROADCAST_ROWS, SizeBound, lookup_join, size_bound, with_size_bound

# Words whose own lexicon score is negated; neighbouring words are not affected.
NEGATORS = ("not", "no", "never")

POSITIVE, NEGATIVE, NEUTRAL = "Positive", "Negative", "Neutral"

# Lexicon words that the audit reports as able to match: letters, after a '#' or not.
MATCHABLE_WORD = r"^#?[a-z_]+$"

# All that a normalized word can be, but for the empty one: a lone '#' is a word too.
NORMALIZED_WORD = r"^(#|#?[a-z_]+)$"

_INTEGER = r"^[+-]?[0-9]+$"


def load_lexicon(lines: DataFrame) -> DataFrame:
    """Parse (line_no, entry) rows of 'word<TAB>score' into one score per word.

    The word is kept exactly (case, spaces, accents).  When a word is listed on
    several lines the one with the greatest line number wins.  A line without
    exactly one TAB, or whose score is not an integer, fails the job.
    """
    parts = F.split(F.col("entry"), "\t", -1)
    score_text = tx.strip_whitespace(F.element_at(parts, 2))
    well_formed = (F.size(parts) == 2) & score_text.rlike(_INTEGER)
    checked = lines.select(
        "line_no",
        F.when(well_formed, F.element_at(parts, 1))
        .otherwise(
            F.raise_error(F.concat(F.lit("malformed lexicon line "), F.col("line_no").cast("string"),
                                   F.lit(": "), F.col("entry")))
        )
        .alias("word"),
        F.when(well_formed, score_text.cast("int")).alias("score"),
    )
    return checked.groupBy("word").agg(F.max_by("score", "line_no").alias("score"))


def flip_negators(lexicon: DataFrame, negators: Sequence[str] = NEGATORS) -> DataFrame:
    """Negate the lexicon's own score of each negator word; add nothing that is missing."""
    return lexicon.select(
        "word",
        F.when(F.col("word").isin(list(negators)), -F.col("score")).otherwise(F.col("score")).alias("score"),
    )


def lookup_scores(
    words: DataFrame, lexicon: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add each word's lexicon score; unknown, empty and NULL words score 0.

    Every input row is kept once.  The lexicon side is reduced to words that a
    normalized word can equal, then broadcast if its size allows.
    """
    lookup = lexicon.where(F.col("word").rlike(NORMALIZED_WORD)).select(
        "word", F.col("score").alias("_lex_score")
    )
    if size_bound(lexicon) is not None:
        lookup = with_size_bound(lookup, size_bound(lexicon))
    joined = lookup_join(words, lookup, "word", "left", max_rows)
    return joined.withColumn("score", F.coalesce(F.col("_lex_score"), F.lit(0))).drop("_lex_score")


def score_documents(
    scored: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Per text: pos (sum of positive scores), neg (sum of negative ones) and n_tokens.

    ``keys`` identify a text; ``carry`` columns are constant within a text and
    are passed through.  A text with no tokens has 0, 0, 0.
    """
    score = F.col("score")
    return group_carrying(
        scored, keys, carry,
        F.sum(F.when(score > 0, score).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(score < 0, score).otherwise(0)).cast("long").alias("neg"),
        F.count("token").alias("n_tokens"),
    )


def ratio_label(pos: str = "pos", neg: str = "neg", n_tokens: str = "n_tokens"):
    """Positive, Negative or Neutral from pos/m against |neg|/m, rounded to 5 places, m = max(n, 1)."""
    p, q, n = F.col(pos), F.col(neg), F.col(n_tokens)
    m = F.greatest(n, F.lit(1))
    pos_ratio = F.bround(p / m, 5)
    neg_ratio = F.bround(F.abs(q / m), 5)
    return F.when(pos_ratio > neg_ratio, POSITIVE).when(pos_ratio < neg_ratio, NEGATIVE).otherwise(NEUTRAL)


def label_by_ratio(scores: DataFrame) -> DataFrame:
    """Add sentiment: the ratio label of each scored row."""
    return scores.withColumn("sentiment", ratio_label())


def count_sentiments(labelled: DataFrame) -> DataFrame:
    """Rows per sentiment label; a label with no rows has no row."""
    return labelled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))


def word_scores(
    df: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str],
    text: str = "text",
    max_rows: int = MAX_BROADCAST_ROWS,
    positions: bool = True,
) -> DataFrame:
    """Token rows with position, token, word and score for every row of ``df``.

    NULL text is scored as 'None'.  ``keys`` columns are copied to every token row.
    Without ``positions`` the position column is left out, which saves about a
    tenth of the scoring time where only per-text sums are wanted.
    """
    cleaned = df.select(*keys, tx.clean_text(tx.with_null_as_none(text)).alias("clean"))
    if positions:
        toks = cleaned.select(*keys, F.posexplode_outer(tx.tokens("clean")).alias("position", "token"))
    else:
        toks = cleaned.select(*keys, F.explode_outer(tx.tokens("clean")).alias("token"))
    words = toks.withColumn("word", tx.clean_token_word("token"))
    return lookup_scores(words, lexicon, max_rows)


def label_texts(
    df: DataFrame,
    lexicon: DataFrame,
    carry: Sequence[str] = (),
    text: str = "text",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """One labelled row per input row: carried columns, pos, neg, n_tokens, sentiment.

    Rows need no key of their own: each gets a generated row number that lives
    only inside this plan (it is never joined on), so repeated rows each count.
    """
    rows = df.select(F.monotonically_increasing_id().alias("_row"), *carry, text)
    scored = word_scores(rows, lexicon, ["_row", *carry], text, max_rows, positions=False)
    per_row = score_documents(scored, ["_row"], carry)
    return label_by_ratio(per_row).drop("_row")


def prepared_lexicon(lines: DataFrame, negators: Sequence[str] = NEGATORS) -> DataFrame:
    """Parsed lexicon with negators flipped: the lookup side of every lexicon job.

    It has at most one word per line and each word is part of its line, so the
    line count and the bytes of all lines bound its size for the broadcast decision.
    """
    bound = lines.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length("entry")), F.lit(0)).alias("bytes")
    ).first()
    return with_size_bound(
        flip_negators(load_lexicon(lines), negators), SizeBound(int(bound["rows"]), int(bound["bytes"]))
    )


def sentiment_counts(df: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """Lexicon label counts over the text column of any table (one count per row, repeats kept)."""
    return count_sentiments(label_texts(df.select(text), lexicon, text=text))
