"""Lexicon scoring rules on small hand-built rows, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodflow.functions import text as tx
from moodflow.operators import lexicon as lx

# A small lexicon made up for these tests (not a published word list).  'no' and
# 'never' test the negator flip both ways; 'not good' and 'cover-up' can never match.
TEST_LEXICON = {
    "good": 3, "bad": -3, "love": 3, "happy": 3, "sad": -2, "won": 3, "no": -1, "never": 2,
    "not good": -2, "cover-up": -3, "ha": 2, "anti": -1,
}

# (text, cleaned text, pos, neg, n_tokens, label); the handles and links are made up.
GOLDEN = [
    ("RT @bob_1: good covid news https://t.co/Ab1", "good covid news ", 3, 0, 3, "Positive"),
    ("#COVID19 is bad", " is bad", 0, -3, 2, "Negative"),
    ("#CovidVaccine #Happy #happy", "ovidvaccine appy #happy", 0, 0, 3, "Neutral"),
    ("#Glove", "love", 3, 0, 1, "Positive"),
    ("not good", "not good", 3, 0, 2, "Positive"),
    ("no Corona", "no corona", 1, 0, 2, "Positive"),
    ("never again", "never again", 0, -2, 2, "Negative"),
    ("good &amp; bad", "good  bad", 3, -3, 2, "Neutral"),
    ("good&amp;bad", "goodbad", 0, 0, 1, "Neutral"),
    ('"good" bad!!', '"good" bad!!', 0, -3, 2, "Negative"),
    ("I won't go", "i won't go", 3, 0, 3, "Positive"),
    ("ALERT : sad", "alesad", 0, 0, 1, "Neutral"),
    ("http://a.b/c-good?x=1 me@bad.com", "-good?x=1 me.com", 0, 0, 2, "Neutral"),
    ("sad\nsad\tgood", "sad sad\tgood", 3, -4, 3, "Negative"),
    ("good love\u001fsad", "good love\u001fsad", 6, -2, 3, "Positive"),
    ("ðŸ™happy", "happy", 3, 0, 1, "Positive"),
    ("ð\u009f\u0099happy", "ð\u009f\u0099happy", 0, 0, 1, "Neutral"),
    ("good,bad coronavirus cover-up", "good,bad coronavirus cover-up", 3, 0, 3, "Positive"),
    ("@only", "", 0, 0, 0, "Neutral"),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return lx.flip_negators(spark.createDataFrame(list(TEST_LEXICON.items()), "word string, score int"))


def test_golden_cases(spark, lexicon):
    rows = spark.createDataFrame([(i, g[0]) for i, g in enumerate(GOLDEN)], "case_id int, text string")
    cleaned = {r.case_id: r.clean for r in rows.select("case_id", tx.clean_text("text").alias("clean")).collect()}
    labelled = {r.case_id: r for r in lx.label_texts(rows, lexicon, carry=["case_id"]).collect()}
    for i, (_, clean, pos, neg, n, label) in enumerate(GOLDEN):
        got = labelled[i]
        assert cleaned[i] == clean, i
        assert (got.pos, got.neg, got.n_tokens, got.sentiment) == (pos, neg, n, label), i
    counts = {r.sentiment: r.n for r in lx.count_sentiments(lx.label_texts(rows, lexicon)).collect()}
    assert counts == {"Positive": 8, "Negative": 4, "Neutral": 7}


def test_null_text_is_scored_as_none_and_repeats_count(spark):
    lexicon = spark.createDataFrame([("none", 2)], "word string, score int")
    rows = spark.createDataFrame([(None,), (None,), ("",), ("none",)], "text string")
    labels = sorted(r.sentiment for r in lx.label_texts(rows, lexicon).collect())
    assert labels == ["Neutral", "Positive", "Positive", "Positive"]


def test_negating_the_lexicon_swaps_positive_and_negative(spark, lexicon):
    rows = spark.createDataFrame([(g[0],) for g in GOLDEN], "text string")
    negated = lexicon.select("word", (-F.col("score")).alias("score"))
    before = {r.sentiment: r.n for r in lx.count_sentiments(lx.label_texts(rows, lexicon)).collect()}
    after = {r.sentiment: r.n for r in lx.count_sentiments(lx.label_texts(rows, negated)).collect()}
    assert after.get("Positive") == before.get("Negative")
    assert after.get("Negative") == before.get("Positive")


def test_doubling_the_input_doubles_every_count(spark, lexicon):
    rows = spark.createDataFrame([(g[0],) for g in GOLDEN], "text string")
    once = {r.sentiment: r.n for r in lx.count_sentiments(lx.label_texts(rows, lexicon)).collect()}
    twice = {r.sentiment: r.n for r in lx.count_sentiments(lx.label_texts(rows.union(rows), lexicon)).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_load_lexicon_latest_line_wins_and_words_are_exact(spark):
    lines = spark.createDataFrame(
        [(1, "a\t1"), (2, "OK\t2"), (3, "a\t3"), (4, " calm\t-1"), (5, "ok\t4")], "line_no long, entry string"
    )
    got = {r.word: r.score for r in lx.load_lexicon(lines).collect()}
    assert got == {"a": 3, "OK": 2, " calm": -1, "ok": 4}


@pytest.mark.parametrize("entry", ["no_tab_here", "two\ttabs\t1", "word\tx3"])
def test_load_lexicon_fails_on_a_malformed_line(spark, entry):
    lines = spark.createDataFrame([(1, "good\t3"), (2, entry)], "line_no long, entry string")
    with pytest.raises(Exception, match="malformed lexicon line"):
        lx.load_lexicon(lines).collect()


def test_flip_negators_touches_only_negators_present(spark):
    lex = spark.createDataFrame([("no", -1), ("never", 2), ("nothing", -2)], "word string, score int")
    got = {r.word: r.score for r in lx.flip_negators(lex).collect()}
    assert got == {"no": 1, "never": -2, "nothing": -2}


def test_ratio_label_rounds_tiny_ratios_to_a_tie(spark):
    rows = spark.createDataFrame([(1, 0, 300_000), (3, -1, 10), (0, 0, 0)], "pos long, neg long, n_tokens long")
    got = [r.sentiment for r in lx.label_by_ratio(rows).collect()]
    assert got == ["Neutral", "Positive", "Neutral"]


def test_normalize_word_examples(spark):
    tokens = ["bad!!", "won't", "#happy", "café", '"good"', "2022", None]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = [r.w for r in df.select(tx.normalize_word("token").alias("w")).collect()]
    assert got == ["bad", "won", "#happy", "caf", "", "", None]


def test_clean_token_word_equals_normalize_word_on_cleaned_tokens(spark):
    texts = ["BAD!! Won't #HappyDay #happy CAFÉ \"Good\" 2022 İstanbul ÉCOLE _Under_score \u212aelvin", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    toks = df.select(F.explode(tx.tokens(tx.clean_text(tx.with_null_as_none("text")))).alias("token"))
    rows = toks.select(tx.normalize_word("token").alias("a"), tx.clean_token_word("token").alias("b")).collect()
    assert rows and all(r.a == r.b for r in rows)


def test_white_space_characters_are_the_regex_class(spark):
    assert len(tx.WHITESPACE_CHARS) == 29 and all(ch.isspace() for ch in tx.WHITESPACE_CHARS)
    df = spark.createDataFrame([(ch,) for ch in tx.WHITESPACE_CHARS], "c string")
    assert df.where(F.col("c").rlike(f"^[{tx.WHITESPACE}]$")).count() == 29
    python_space = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    assert sorted(python_space) == sorted(tx.WHITESPACE_CHARS)


def test_tokens_split_on_unicode_white_space_only(spark):
    df = spark.createDataFrame([("a　b​c d  e\r\nf",), ("   ",)], "t string")
    got = [r.toks for r in df.select(tx.tokens("t").alias("toks")).collect()]
    assert got == [["a", "b​c", "d", "e", "f"], []]


def test_documents_with_the_bundled_afinn_lexicon(spark, small_tables):
    import os

    import pyspark

    from moodflow.sources import files, tables

    afinn = os.path.join(os.path.dirname(pyspark.__file__), "data", "streaming", "AFINN-111.txt")
    if not os.path.exists(afinn):
        pytest.skip("this PySpark build has no bundled AFINN-111 file")
    lexicon = lx.prepared_lexicon(files.read_lexicon_file(spark, afinn))
    docs = tables.read_table(spark, small_tables, "documents").select("text")
    got = {r.sentiment: r.n for r in lx.sentiment_counts(docs, lexicon).collect()}
    assert got == {"Positive": 79, "Negative": 46, "Neutral": 75}


def test_strip_and_blank_follow_python_white_space(spark):
    texts = [tx.WHITESPACE_CHARS + "a b" + tx.WHITESPACE_CHARS, "　x ", "", tx.WHITESPACE_CHARS,
             "x", "  \u0085y z ", "é　", "​zero-width is not white space​", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", tx.strip_whitespace("text").alias("s"), tx.is_blank("text").alias("b")).collect()
    for r in rows:
        assert r.s == (None if r.text is None else r.text.strip())
        assert r.b == (r.text is None or r.text.strip() == "")


def test_hashtags_and_mentions_keep_null_and_empty_apart(spark):
    texts = ["#Covid and #VACCINE_2 x#no", "mail a@b.c, ping @Ann_1", "nothing here", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(tx.hashtags("text").alias("h"), tx.mentions("text").alias("m")).collect()
    assert [r.h for r in rows] == [["#covid", "#vaccine_2"], [], [], None]
    assert [r.m for r in rows] == [[], ["Ann_1"], [], None]
