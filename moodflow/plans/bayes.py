"""Naive Bayes jobs: train once into a model table, score the feed, evaluate and tune.

Training writes the per-word class counts and the model as Parquet tables; later
steps read those tables, so the training input is scanned once however many
times the model is used.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions import text as tx
from moodflow.functions.time import utc_day
from moodflow.operators import bayes as nb
from moodflow.operators import lexicon as lx
from moodflow.operators import tweets as tw
from moodflow.operators.joins import lookup_join
from moodflow.operators.ranking import top_k
from moodflow.plans import sql_fragments as sq
from moodflow.plans.sentiment import feed_lexicon
from moodflow.sources import sinks, tables
from moodflow.sources.storage import work_dir

FOLDS = 5
SMOOTHING_CANDIDATES = (0.5, 1.0, 2.0)


@dataclass
class TrainedModel:
    table: DataFrame
    log_prior: float
    path: str


def labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training posts with polarity decoded from the code (compared as text)."""
    raw = tables.training_posts(spark, tables_dir)
    return raw.select("post_id", "text", tw.polarity("code").alias("polarity"))


def decode_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """post_id, text and decoded polarity of every training post, repeats kept."""
    return labelled_posts(spark, tables_dir)


def train(labelled: DataFrame, smoothing: float = 1.0, out_dir: str | None = None,
          spark: SparkSession | None = None) -> TrainedModel:
    """Fit the model on (text, polarity) rows and write it as a table under ``out_dir``.

    Fails when positive or negative rows are missing.
    """
    spark = spark or labelled.sparkSession
    base = out_dir or work_dir(spark, "naive_bayes")
    counts_path, model_path = f"{base}/word_counts", f"{base}/model"
    counts = sinks.store_table(nb.word_class_counts(nb.training_features(labelled)), counts_path)
    totals = nb.totals_of(counts)
    model = sinks.store_table(nb.model_table(counts, totals, smoothing), model_path)
    return TrainedModel(model, totals.log_prior(smoothing), model_path)


def train_naive_bayes(spark: SparkSession, tables_dir: str, smoothing: float = 1.0,
                      out_dir: str | None = None) -> DataFrame:
    """The model table over all training posts: word, n_pos, n_neg, log_ratio, log_prior."""
    return train(labelled_posts(spark, tables_dir), smoothing, out_dir, spark).table


def _feed_probabilities(spark: SparkSession, tables_dir: str, model: TrainedModel) -> DataFrame:
    feed = tables.feed(spark, tables_dir).select("id", "fetched_at", "text")
    return nb.text_log_odds(feed, model.table, model.log_prior, ["id", "fetched_at"])


def score_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p_pos and p_neg of every feed row under the model trained on all training posts."""
    model = train(labelled_posts(spark, tables_dir), 1.0, None, spark)
    return _feed_probabilities(spark, tables_dir, model)


def label_by_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's p_pos and Naive Bayes label."""
    scored = score_naive_bayes(spark, tables_dir)
    return nb.label_by_probability(scored).select("id", "fetched_at", "p_pos", "sentiment")


def bayes_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed rows per Naive Bayes label; the counts are stored as a tab-separated file."""
    base = out_dir or work_dir(spark, "bayes_sentiment")
    model = train(labelled_posts(spark, tables_dir), 1.0, f"{base}/model", spark)
    labelled = nb.label_by_probability(_feed_probabilities(spark, tables_dir, model))
    sinks.write_sentiment_counts(lx.count_sentiments(labelled), f"{base}/counts")
    return sinks.read_sentiment_counts(spark, f"{base}/counts")


def _fold(post_id: str = "post_id"):
    return F.pmod(F.col(post_id), F.lit(FOLDS))


def bayes_evaluation(spark: SparkSession, tables_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Confusion counts on held-out posts (post_id % 5 = 0) of a model trained on the rest."""
    labelled = labelled_posts(spark, tables_dir)
    model = train(labelled.where(_fold() != 0), smoothing, None, spark)
    held_out = labelled.where((_fold() == 0) & F.col("polarity").isin("positive", "negative"))
    scored = nb.text_log_odds(held_out.withColumnRenamed("polarity", "actual"), model.table, model.log_prior,
                              ["actual"])
    predicted = nb.label_by_probability(scored)
    return predicted.groupBy("actual", F.col("sentiment").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))


def bayes_cross_validation(
    spark: SparkSession, tables_dir: str, candidates=SMOOTHING_CANDIDATES
) -> DataFrame:
    """Five-fold cross-validated accuracy per smoothing value, and the best value.

    Fold f's model counts are the all-folds counts minus fold f's own, so one
    aggregate by (word, fold) yields all five models; every candidate smoothing
    value is a column of the same table, and all held-out rows are scored in
    one pass instead of fifteen trainings.
    """
    labelled = labelled_posts(spark, tables_dir)
    rows = labelled.where(F.col("polarity").isin("positive", "negative")).select(
        F.monotonically_increasing_id().alias("_row"),
        _fold().alias("fold"),
        (F.col("polarity") == "positive").alias("is_pos"),
        tx.bayes_features(tx.clean_text(tx.with_null_as_none("text"))).alias("features"),
    )
    base = work_dir(spark, "bayes_cv")
    rows = sinks.store_table(rows, f"{base}/rows")

    marker = F.lit("")
    fold_counts = rows.select(
        "fold", "is_pos", F.explode(F.array_union("features", F.array(marker))).alias("word")
    ).groupBy("word", "fold").agg(
        F.count_if("is_pos").alias("f_pos"), F.count_if(~F.col("is_pos")).alias("f_neg")
    )
    word_totals = fold_counts.groupBy("word").agg(F.sum("f_pos").alias("all_pos"), F.sum("f_neg").alias("all_neg"))
    per_fold = fold_counts.join(word_totals, "word").select(
        "word", "fold", "f_pos", "f_neg",
        (F.col("all_pos") - F.col("f_pos")).alias("rest_pos"),
        (F.col("all_neg") - F.col("f_neg")).alias("rest_neg"),
    )
    per_fold = sinks.store_table(per_fold, f"{base}/per_fold")

    # Totals of the training side of each fold, computed from the same table.
    is_word = F.col("word") != marker
    all_totals = word_totals.agg(
        F.sum(F.when(~is_word, F.col("all_pos"))).alias("n_pos"),
        F.sum(F.when(~is_word, F.col("all_neg"))).alias("n_neg"),
        F.sum(F.when(is_word, F.col("all_pos"))).alias("t_pos"),
        F.sum(F.when(is_word, F.col("all_neg"))).alias("t_neg"),
        F.count_if(is_word).alias("v"),
    ).first()
    fold_rows = per_fold.groupBy("fold").agg(
        F.sum(F.when(~is_word, F.col("f_pos"))).alias("n_pos"),
        F.sum(F.when(~is_word, F.col("f_neg"))).alias("n_neg"),
        F.sum(F.when(is_word, F.col("f_pos"))).alias("t_pos"),
        F.sum(F.when(is_word, F.col("f_neg"))).alias("t_neg"),
        F.count_if(is_word & (F.col("rest_pos") + F.col("rest_neg") == 0)).alias("only_here"),
    ).collect()
    train_totals = {}
    for r in fold_rows:
        train_totals[r["fold"]] = nb.ModelTotals(
            int(all_totals["n_pos"] or 0) - int(r["n_pos"] or 0),
            int(all_totals["n_neg"] or 0) - int(r["n_neg"] or 0),
            int(all_totals["t_pos"] or 0) - int(r["t_pos"] or 0),
            int(all_totals["t_neg"] or 0) - int(r["t_neg"] or 0),
            int(all_totals["v"] or 0) - int(r["only_here"] or 0),
        )
    for fold, totals in train_totals.items():
        if not totals.n_pos or not totals.n_neg:
            raise ValueError(f"training without fold {fold} has rows of one class only")

    def per_fold_value(fn):
        expr = F.lit(None).cast("double")
        for f, t in train_totals.items():
            expr = F.when(F.col("fold") == f, F.lit(float(fn(t)))).otherwise(expr)
        return expr

    ratio_cols = []
    for i, a in enumerate(candidates):
        den_pos = per_fold_value(lambda t, a=a: t.t_pos + a * t.vocabulary)
        den_neg = per_fold_value(lambda t, a=a: t.t_neg + a * t.vocabulary)
        ratio_cols.append(
            (F.log((F.col("rest_pos") + a) / den_pos) - F.log((F.col("rest_neg") + a) / den_neg)).alias(f"lr{i}")
        )
    models = per_fold.where(is_word & (F.col("rest_pos") + F.col("rest_neg") > 0)).select("word", "fold", *ratio_cols)

    words = rows.select("_row", "fold", "is_pos", F.explode_outer("features").alias("word"))
    joined = lookup_join(words, models, ["word", "fold"], "left")
    evidence = joined.groupBy("_row").agg(
        F.first("fold").alias("fold"),
        F.first("is_pos").alias("is_pos"),
        *[F.coalesce(F.sum(f"lr{i}"), F.lit(0.0)).alias(f"e{i}") for i in range(len(candidates))],
    )
    per_candidate = []
    for i, a in enumerate(candidates):
        prior = per_fold_value(lambda t, a=a: t.log_prior(a) if t.n_pos + a > 0 and t.n_neg + a > 0 else 0.0)
        p_pos = F.lit(1.0) / (F.lit(1.0) + F.exp(-(prior + F.col(f"e{i}"))))
        label = nb.probability_label("_p")
        correct = ((label == nb.POSITIVE) & F.col("is_pos")) | ((label == nb.NEGATIVE) & ~F.col("is_pos"))
        per_candidate.append(
            evidence.select("fold", p_pos.alias("_p"), "is_pos")
            .select(F.lit(float(a)).alias("smoothing"), "fold", correct.alias("_ok"))
        )
    scored = per_candidate[0]
    for p in per_candidate[1:]:
        scored = scored.unionByName(p)
    # Counts by fold make exact fractions, so equal candidates tie whatever the order of the rows.
    parts: dict[float, list[Fraction]] = {}
    for r in scored.groupBy("smoothing", "fold").agg(F.count_if("_ok").alias("right"), F.count(F.lit(1)).alias("n")).collect():
        parts.setdefault(r["smoothing"], []).append(Fraction(r["right"], r["n"]))
    means = {smoothing: sum(found) / len(found) for smoothing, found in parts.items()}
    best = min(means, key=lambda smoothing: (-means[smoothing], smoothing))
    result = [(smoothing, float(mean), smoothing == best) for smoothing, mean in means.items()]
    return spark.createDataFrame(result, "smoothing double, mean_accuracy double, best boolean")


def bayes_top_features(spark: SparkSession, tables_dir: str, k: int = 25, min_count: int = 20) -> DataFrame:
    """The ``k`` words that most favour each class, among words seen at least ``min_count`` times."""
    model = train(labelled_posts(spark, tables_dir), 1.0, None, spark).table
    frequent = model.where(F.col("n_pos") + F.col("n_neg") >= min_count)
    pos = top_k(frequent, k, [F.col("log_ratio").desc(), F.col("word").asc()]).withColumn("class", F.lit("positive"))
    neg = top_k(frequent, k, [F.col("log_ratio").asc(), F.col("word").asc()]).withColumn("class", F.lit("negative"))
    cols = ["class", "rank", "word", "log_ratio", "n_pos", "n_neg"]
    return pos.select(*cols).unionByName(neg.select(*cols))


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon label against Naive Bayes label for every distinct post (latest landing).

    Both scorers run per landing; the dedupe keeps each post's latest landing for
    each, and the two per-post tables meet on id.
    """
    model = train(labelled_posts(spark, tables_dir), 1.0, None, spark)
    feed = tables.feed(spark, tables_dir).select("id", "fetched_at", "text")
    lexicon = lx.label_texts(feed, feed_lexicon(spark, tables_dir), carry=["id", "fetched_at"])
    lex_posts = lexicon.groupBy("id").agg(F.max_by("sentiment", "fetched_at").alias("lexicon"))
    bayes = nb.label_by_probability(nb.text_log_odds(feed, model.table, model.log_prior, ["id", "fetched_at"]))
    bayes_posts = bayes.groupBy("id").agg(F.max_by("sentiment", "fetched_at").alias("bayes"))
    both = lex_posts.join(bayes_posts, "id")
    return both.groupBy("lexicon", "bayes").agg(F.count(F.lit(1)).alias("n"))


def bayes_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per UTC creation day and Naive Bayes label, with each label's share of the day.

    The second classifier's view of the daily mood, to set beside the lexicon's
    daily report.  The model is trained once on all labelled posts; every landing
    is scored, each post keeps its latest landing's label and creation time (only
    those small values cross the dedupe shuffle), and posts are counted by day.
    """
    model = train(labelled_posts(spark, tables_dir), 1.0, None, spark)
    feed = tables.feed(spark, tables_dir).select("id", "fetched_at", "created_at", "text")
    scored = nb.label_by_probability(
        nb.text_log_odds(feed, model.table, model.log_prior, ["id", "fetched_at", "created_at"])
    )
    posts = tw.latest_landing(scored.select("id", "fetched_at", "created_at", "sentiment"), "id", "fetched_at")
    daily = posts.groupBy(utc_day("created_at").alias("day"), "sentiment").agg(F.count(F.lit(1)).alias("n"))
    # One row per (day, label): the window over a day is at most three rows.
    return daily.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("day")))


def lexicon_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human polarity against the lexicon label over every training post."""
    labelled = labelled_posts(spark, tables_dir).withColumnRenamed("polarity", "actual")
    predicted = lx.label_texts(labelled, feed_lexicon(spark, tables_dir), carry=["actual"])
    return predicted.groupBy("actual", F.col("sentiment").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))


def training_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct posts and share of rows per decoded polarity."""
    labelled = labelled_posts(spark, tables_dir)
    per_class = labelled.groupBy("polarity").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("post_id").alias("n_posts")
    )
    # One row per polarity value, so the window over all rows is a handful of rows.
    return per_class.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))


# DuckDB restatements; the test suite compares each job with its SQL.

_DECODED = """decoded AS (
    SELECT post_id, text,
           CASE code WHEN '0' THEN 'negative' WHEN '4' THEN 'positive' ELSE 'neutral' END AS polarity
    FROM training_posts
)"""

DECODED_POLARITY_SQL = f"""WITH {_DECODED} SELECT post_id, text, polarity FROM decoded"""

LABEL_BALANCE_SQL = f"""WITH {_DECODED}
SELECT polarity, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts,
       count(*) / (SELECT count(*) FROM decoded) AS share
FROM decoded GROUP BY polarity"""

LEXICON_EVALUATION_SQL = f"""WITH {sq.LEXICON_CTE}, {_DECODED},
train_rows AS (SELECT row_number() OVER () AS rid, polarity, text FROM decoded),
{sq.scored_rows_cte("train_rows", "polarity")}
SELECT polarity AS actual, sentiment AS predicted, count(*) AS n FROM doc_scores GROUP BY ALL"""

MODEL_TABLE_SQL = f"""WITH {_DECODED}, {sq.bayes_model_cte("decoded")}
SELECT word, n_pos, n_neg, log_ratio, log_prior FROM nb_model"""

_FEED_NB = f"""{_DECODED}, {sq.bayes_model_cte("decoded")},
feed_rows AS (SELECT row_number() OVER () AS rid, id, fetched_at, text FROM tweet_feed),
{sq.bayes_scores_cte("feed_rows", "id, fetched_at")}"""

FEED_PROBABILITIES_SQL = f"""WITH {_FEED_NB}
SELECT id, fetched_at, p_pos, 1 - p_pos AS p_neg FROM nb_scores"""

FEED_PROBABILITY_LABELS_SQL = f"""WITH {_FEED_NB}
SELECT id, fetched_at, p_pos, {sq.NB_LABEL} AS sentiment FROM nb_scores"""

BAYES_LABEL_COUNTS_SQL = f"""WITH {_FEED_NB}
SELECT {sq.NB_LABEL} AS sentiment, count(*) AS n FROM nb_scores GROUP BY 1"""

BAYES_CONFUSION_SQL = f"""WITH {_DECODED},
train AS (SELECT * FROM decoded WHERE post_id % 5 <> 0),
{sq.bayes_model_cte("train")},
held_out AS (
    SELECT row_number() OVER () AS rid, polarity, text FROM decoded
    WHERE post_id % 5 = 0 AND polarity IN ('positive', 'negative')
),
{sq.bayes_scores_cte("held_out", "polarity")}
SELECT polarity AS actual, {sq.NB_LABEL} AS predicted, count(*) AS n FROM nb_scores GROUP BY ALL"""

TOP_FEATURES_SQL = f"""WITH {_DECODED}, {sq.bayes_model_cte("decoded")},
frequent AS (SELECT * FROM nb_model WHERE n_pos + n_neg >= 20),
ranked AS (
    SELECT 'positive' AS class,
           CAST(row_number() OVER (ORDER BY log_ratio DESC, word) AS INTEGER) AS rank, word, log_ratio, n_pos, n_neg
    FROM frequent
    UNION ALL
    SELECT 'negative', CAST(row_number() OVER (ORDER BY log_ratio, word) AS INTEGER), word, log_ratio, n_pos, n_neg
    FROM frequent
)
SELECT * FROM ranked WHERE rank <= 25"""

LABEL_AGREEMENT_SQL = f"""WITH {sq.post_labels_cte()}, {_DECODED}, {sq.bayes_model_cte("decoded")},
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT row_number() OVER () AS rid, id, text,
               row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM tweet_feed
    ) WHERE rn = 1
),
{sq.bayes_scores_cte("latest", "id")}
SELECT p.sentiment AS lexicon, {sq.NB_LABEL.replace("p_pos", "b.p_pos")} AS bayes, count(*) AS n
FROM post_labels p JOIN nb_scores b ON b.id = p.id GROUP BY ALL"""

BAYES_DAILY_SENTIMENT_SQL = f"""WITH {_DECODED}, {sq.bayes_model_cte("decoded")},
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT row_number() OVER () AS rid, id, created_at, text,
               row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM tweet_feed
    ) WHERE rn = 1
),
{sq.bayes_scores_cte("latest", "id, created_at")},
daily AS (
    SELECT {sq.utc_day_sql("created_at")} AS day, {sq.NB_LABEL} AS sentiment, count(*) AS n
    FROM nb_scores GROUP BY ALL
)
SELECT day, sentiment, n, n / sum(n) OVER (PARTITION BY day) AS share FROM daily"""
