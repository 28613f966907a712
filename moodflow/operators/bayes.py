"""Two-class multinomial Naive Bayes on word presence, trained and applied as Spark jobs.

Features of a text are the distinct maximal runs of a-z in its cleaned form.
With smoothing a, vocabulary V and per-class sums T_c of word counts n_wc:

    P(w | c)   = (n_wc + a) / (T_c + a * |V|)
    log_ratio  = ln P(w | pos) - ln P(w | neg)
    log_prior  = ln((N_pos + a) / (N_neg + a))      (N_c: training rows per class)
    p_pos      = 1 / (1 + exp(-(log_prior + sum of log_ratio over the text's known words)))

Training is one explode and one aggregate by word; the model is a table with one
row per word.  Scoring joins texts' words to that table, broadcasting it only when
its row count is under the limit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions import text as tx
from moodflow.operators.grouping import group_carrying
from moodflow.operators.joins import MAX_BROADCAST_ROWS, lookup_join

POSITIVE, NEGATIVE, NEUTRAL = "Positive", "Negative", "Neutral"

# Labels compare the two class probabilities rounded to 2 places (half away from
# zero), which is these thresholds on p_pos.
POSITIVE_AT = 0.505
NEGATIVE_AT = 0.495

# Every training row also counts toward this pseudo-word, which is never a
# feature (features are non-empty), so the class row counts come out of the
# same aggregate as the word counts.
_ROW_MARKER = ""


@dataclass(frozen=True)
class ModelTotals:
    n_pos: int
    n_neg: int
    t_pos: int
    t_neg: int
    vocabulary: int

    def log_prior(self, smoothing: float) -> float:
        return math.log((self.n_pos + smoothing) / (self.n_neg + smoothing))


def training_features(labelled: DataFrame, text: str = "text", polarity: str = "polarity") -> DataFrame:
    """(is_pos, features) for positive and negative rows; NULL text is 'None'."""
    kept = labelled.where(F.col(polarity).isin("positive", "negative"))
    return kept.select(
        (F.col(polarity) == "positive").alias("is_pos"),
        tx.bayes_features(tx.clean_text(tx.with_null_as_none(text))).alias("features"),
    )


def word_class_counts(features: DataFrame) -> DataFrame:
    """(word, n_pos, n_neg) with the row-marker pseudo-word carrying the class row counts."""
    words = features.select(
        "is_pos", F.explode(F.array_union("features", F.array(F.lit(_ROW_MARKER)))).alias("word")
    )
    return words.groupBy("word").agg(
        F.count_if(F.col("is_pos")).alias("n_pos"),
        F.count_if(~F.col("is_pos")).alias("n_neg"),
    )


def totals_of(counts: DataFrame) -> ModelTotals:
    """Class row counts, per-class word sums and vocabulary size (one small aggregate)."""
    is_word = F.col("word") != _ROW_MARKER
    row = counts.agg(
        F.sum(F.when(~is_word, F.col("n_pos")).otherwise(0)).alias("n_pos"),
        F.sum(F.when(~is_word, F.col("n_neg")).otherwise(0)).alias("n_neg"),
        F.sum(F.when(is_word, F.col("n_pos")).otherwise(0)).alias("t_pos"),
        F.sum(F.when(is_word, F.col("n_neg")).otherwise(0)).alias("t_neg"),
        F.count_if(is_word).alias("vocabulary"),
    ).first()
    return ModelTotals(*(int(row[i] or 0) for i in range(5)))


def model_table(counts: DataFrame, totals: ModelTotals, smoothing: float = 1.0) -> DataFrame:
    """word, n_pos, n_neg, log_ratio, log_prior from word counts and their totals."""
    if totals.n_pos == 0 or totals.n_neg == 0:
        raise ValueError("Naive Bayes training needs both positive and negative rows")
    a = float(smoothing)
    den_pos = totals.t_pos + a * totals.vocabulary
    den_neg = totals.t_neg + a * totals.vocabulary
    # ln P(w|pos) - ln P(w|neg), written so that words with equal count ratios get
    # bit-identical values and rank ties are decided by the word alone.
    log_ratio = F.log((F.col("n_pos") + a) / (F.col("n_neg") + a)) + F.lit(math.log(den_neg / den_pos))
    return counts.where(F.col("word") != _ROW_MARKER).select(
        "word",
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        log_ratio.alias("log_ratio"),
        F.lit(totals.log_prior(a)).alias("log_prior"),
    )


def text_log_odds(
    df: DataFrame,
    model: DataFrame,
    log_prior: float,
    carry: list[str],
    text: str = "text",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """One row per input row: carried columns and p_pos, p_neg under the model.

    Words not in the model add nothing; a text with no known words gets the prior.
    """
    rows = df.select(F.monotonically_increasing_id().alias("_row"), *carry,
                     tx.bayes_features(tx.clean_text(tx.with_null_as_none(text))).alias("features"))
    words = rows.select("_row", *carry, F.explode_outer("features").alias("word"))
    joined = lookup_join(words, model.select("word", "log_ratio"), "word", "left", max_rows)
    per_row = group_carrying(
        joined, ["_row"], carry, F.coalesce(F.sum("log_ratio"), F.lit(0.0)).alias("_evidence")
    )
    p_pos = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(log_prior) + F.col("_evidence"))))
    return per_row.select(*carry, p_pos.alias("p_pos"), (F.lit(1.0) - p_pos).alias("p_neg"))


def probability_label(p_pos: str = "p_pos"):
    c = F.col(p_pos)
    return F.when(c >= POSITIVE_AT, POSITIVE).when(c <= NEGATIVE_AT, NEGATIVE).otherwise(NEUTRAL)


def label_by_probability(scored: DataFrame) -> DataFrame:
    """Add sentiment from p_pos: Positive at 0.505 or more, Negative at 0.495 or less, else Neutral."""
    return scored.withColumn("sentiment", probability_label())


def bayes_label_counts(df: DataFrame, model: DataFrame, log_prior: float, text: str = "text") -> DataFrame:
    """Naive Bayes label counts over the text column of any table (one count per row)."""
    labelled = label_by_probability(text_log_odds(df.select(text), model, log_prior, [], text))
    return labelled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
