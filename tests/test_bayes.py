"""Naive Bayes arithmetic on a tiny hand-made training set, and agreement with Spark ML."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from moodflow.functions import text as tx
from moodflow.operators import bayes as nb
from moodflow.plans import bayes as plans

# Made-up training texts: two positive, two negative.
TRAIN = [("good good day", "positive"), ("love good", "positive"), ("bad day", "negative"),
         ("sad bad", "negative"), ("whatever", "neutral")]

# (text, p_pos, label), worked out by hand with smoothing 1.
EXPECTED = [
    ("good", 3 / 4, "Positive"),
    ("good good", 3 / 4, "Positive"),
    ("love day", 2 / 3, "Positive"),
    ("bad sad", 1 / 7, "Negative"),
    ("good bad", 1 / 2, "Neutral"),
    ("day", 1 / 2, "Neutral"),
    ("unseen", 1 / 2, "Neutral"),
    ("", 1 / 2, "Neutral"),
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    labelled = spark.createDataFrame(TRAIN, "text string, polarity string")
    return plans.train(labelled, 1.0, str(tmp_path_factory.mktemp("model")), spark)


def test_probabilities_and_labels(spark, model):
    rows = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(EXPECTED)], "i int, text string")
    scored = {r.i: r for r in nb.label_by_probability(nb.text_log_odds(rows, model.table, model.log_prior, ["i"])).collect()}
    for i, (_, p, label) in enumerate(EXPECTED):
        assert scored[i].p_pos == pytest.approx(p, abs=1e-12)
        assert scored[i].p_neg == pytest.approx(1 - p, abs=1e-12)
        assert scored[i].sentiment == label


def test_model_table_columns(model):
    rows = {r.word: r for r in model.table.collect()}
    assert set(rows) == {"good", "day", "love", "bad", "sad"}
    assert (rows["good"].n_pos, rows["good"].n_neg) == (2, 0)
    assert rows["good"].log_ratio == pytest.approx(math.log((3 / 7) / (1 / 7)))
    assert rows["day"].log_prior == pytest.approx(0.0)


def test_training_needs_both_classes(spark, tmp_path):
    only_pos = spark.createDataFrame([("good", "positive")], "text string, polarity string")
    with pytest.raises(ValueError):
        plans.train(only_pos, 1.0, str(tmp_path), spark)


@pytest.mark.parametrize("p,label", [(0.495, "Negative"), (0.496, "Neutral"), (0.504, "Neutral"), (0.505, "Positive")])
def test_probability_thresholds(spark, p, label):
    df = spark.createDataFrame([(p,)], "p_pos double")
    assert nb.label_by_probability(df).first().sentiment == label


def test_matches_spark_ml_naive_bayes(spark, medium_tables, tmp_path):
    """Same model as Spark ML's multinomial Naive Bayes on binary word-presence vectors."""
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer

    labelled = plans.labelled_posts(spark, medium_tables)
    model = plans.train(labelled, 1.0, str(tmp_path), spark)
    kept = labelled.where(F.col("polarity").isin("positive", "negative")).select(
        (F.col("polarity") == "positive").cast("double").alias("label"),
        tx.bayes_features(tx.clean_text(tx.with_null_as_none("text"))).alias("words"),
        "post_id",
    )
    vectors = CountVectorizer(inputCol="words", outputCol="features", binary=True, minDF=1.0).fit(kept)
    data = vectors.transform(kept)
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(data)
    ml_pos = {r.post_id: float(r.probability[1]) for r in ml.transform(data).select("post_id", "probability").collect()}
    ml_prior = ml.pi[1] - ml.pi[0]
    theta = ml.theta.toArray()
    ml_words = dict(zip(vectors.vocabulary, theta[1] - theta[0]))
    table = {r.word: r.log_ratio for r in model.table.collect()}
    assert set(table) == set(ml_words)
    for w, lr in table.items():
        assert lr == pytest.approx(ml_words[w], abs=1e-9)
    assert model.log_prior == pytest.approx(ml_prior, abs=1e-9)

    scored = nb.text_log_odds(
        labelled.where(F.col("polarity").isin("positive", "negative")), model.table, model.log_prior, ["post_id"]
    )
    ours = {r.post_id: r.p_pos for r in scored.collect()}
    assert ours.keys() == ml_pos.keys()
    for post_id, p in ours.items():
        assert p == pytest.approx(ml_pos[post_id], abs=1e-9)


def test_label_counts_of_any_table(spark, model):
    df = spark.createDataFrame([("good",), ("bad sad",), ("unseen",), (None,)], "body string")
    got = {r.sentiment: r.n for r in nb.bayes_label_counts(df, model.table, model.log_prior, text="body").collect()}
    assert got == {"Positive": 1, "Negative": 1, "Neutral": 2}


def test_daily_labels_match_their_sql(spark, medium_tables):
    from compare import assert_same_rows

    assert_same_rows(plans.bayes_daily_sentiment(spark, medium_tables), plans.BAYES_DAILY_SENTIMENT_SQL, medium_tables)


def test_daily_labels_count_each_post_once(spark, medium_tables):
    daily = plans.bayes_daily_sentiment(spark, medium_tables)
    posts = spark.read.parquet(f"{medium_tables}/tweet_feed.parquet")
    assert daily.agg(F.sum("n")).first()[0] == posts.select("id").distinct().count()
    shares = daily.groupBy("day").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)
