"""Property tests: the Spark expressions against a plain-Python statement of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from moodflow.functions import text as tx
from moodflow.operators import lexicon as lx

# Characters chosen to hit every cleaning rule and the white-space and case edge cases.
ALPHABET = list("abcgodnRTAEL:@#_&;mp/.htsx019 ") + [
    "\n", "\t", "\r", " ", " ", "　", "​", "\u001f",
    "ð", "Ÿ", "™", "İ", "Σ", "é", '"', "!", "'", ",", "-",
]
FRAGMENTS = ["RT @bob: ", "https://t.co/x1", "&amp;", "ðŸ™", "#COVID19", "#Good", "good",
             "bad", "not", "no", "never", "sad"]

# A lexicon made up for these tests.
LEXICON = {"good": 3, "bad": -3, "sad": -2, "no": -1, "never": 2, "not": -1, "#good": 1, "go": 1}


def python_clean(text: str) -> str:
    text = re.sub(r"@[A-Za-z0-9_]+", "", text)
    text = re.sub(r"#[A-Z0-9]+", "", text)
    text = text.replace("RT : ", "")
    text = re.sub(r"https?://[A-Za-z0-9./]+", "", text)
    text = text.replace("&amp;", "").replace("ðŸ™", "").replace("\n", " ")
    return text.lower()


def python_scores(text: str) -> tuple[int, int, int]:
    flipped = {w: (-s if w in ("not", "no", "never") else s) for w, s in LEXICON.items()}
    pos = neg = n = 0
    for token in python_clean(text).split():
        word = re.match(r"^#?[a-zA-Z_]*", token).group(0).lower()
        score = flipped.get(word, 0)
        n += 1
        if score > 0:
            pos += score
        else:
            neg += score
    return pos, neg, n


texts = st.lists(
    st.lists(st.one_of(st.sampled_from(ALPHABET), st.sampled_from(FRAGMENTS)), max_size=25).map("".join),
    min_size=1, max_size=60,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=texts)
def test_cleaning_and_scores_follow_the_rules(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, text string")
    cleaned = {r.i: r.c for r in df.select("i", tx.clean_text("text").alias("c")).collect()}
    lexicon = lx.flip_negators(spark.createDataFrame(list(LEXICON.items()), "word string, score int"))
    scored = {r.i: (r.pos, r.neg, r.n_tokens) for r in lx.label_texts(df, lexicon, carry=["i"]).collect()}
    for i, t in enumerate(batch):
        assert cleaned[i] == python_clean(t), repr(t)
        assert scored[i] == python_scores(t), repr(t)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=texts)
def test_counts_sum_to_rows_and_ignore_partitioning(spark, batch):
    lexicon = spark.createDataFrame(list(LEXICON.items()), "word string, score int")
    df = spark.createDataFrame([(t,) for t in batch], "text string")
    one = {r.sentiment: r.n for r in lx.sentiment_counts(df.repartition(1), lexicon).collect()}
    many = {r.sentiment: r.n for r in lx.sentiment_counts(df.repartition(7), lexicon).collect()}
    assert one == many
    assert sum(one.values()) == len(batch)


def test_flagship_plan_broadcasts_the_lexicon_and_stays_in_the_jvm(spark, small_tables):
    from moodflow.plans import sentiment

    feed = spark.read.parquet(f"{small_tables}/tweet_feed.parquet").select("text")
    counts = lx.sentiment_counts(feed, sentiment.feed_lexicon(spark, small_tables))
    counts.collect()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan
    scan = counts._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<text:string>" in scan


def test_date_filter_reaches_the_scan(spark, small_tables):
    from moodflow.operators import tweets as tw

    feed = spark.read.parquet(f"{small_tables}/tweet_feed.parquet")
    plan = tw.filter_date_range(feed)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_keyword_match_examples(spark):
    rows = ["no Corona", "#COVID19", "coronavirus", "covid19", "#covid news", "Covid,", "x_covid", None]
    df = spark.createDataFrame([(t,) for t in rows], "text string")
    got = [r.m for r in df.select(tx.contains_keyword("text", ["covid", "corona", "#CovidVaccine"]).alias("m")).collect()]
    assert got == [True, False, False, False, True, True, False, False]


def test_keyword_match_uses_simple_case_folding(spark):
    # Kelvin sign and long s fold to k and s; dotted and dotless i fold to nothing else.
    rows = ["\u212aovid", "\u017fad", "cov\u0130d", "cov\u0131d", "COVID", "İyi"]
    df = spark.createDataFrame([(t,) for t in rows], "text string")
    got = [r.m for r in df.select(tx.contains_keyword("text", ["kovid", "sad", "covid", "İyi"]).alias("m")).collect()]
    assert got == [True, True, False, False, True, True]


def test_stored_table_reads_back_with_its_written_schema(spark, tmp_path):
    from moodflow.sources import sinks

    df = spark.createDataFrame([(1, "a", None), (2, None, 3.5)], "id long, s string, x double")
    back = sinks.store_table(df, str(tmp_path / "t"))
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())
