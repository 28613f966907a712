"""Reports over the feed: sentiment by day, language, account and tag; words, tags, activity.

Reports on distinct posts start from ``posts.post_labels`` (scores) or
``posts.latest_features`` (tags, words, flags), both of which reduce every landing
to a few values before the shuffle that keeps each post's latest landing.
Every aggregation here is decomposable or is planned by Spark as a two-level
distinct aggregate, so an account or tag holding a third of all rows is split
across tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions import text as tx
from moodflow.functions.time import seconds_between, utc_day, utc_hour
from moodflow.operators import lexicon as lx
from moodflow.operators import tweets as tw
from moodflow.operators.joins import lookup_join
from moodflow.operators.ranking import top_k, top_k_per_group
from moodflow.plans import sql_fragments as sq
from moodflow.plans.posts import latest_features, post_labels
from moodflow.plans.sentiment import feed_lexicon
from moodflow.sources import sinks, tables
from moodflow.sources.storage import work_dir


def _is(label: str):
    return F.col("sentiment") == F.lit(label)


def _label_counts():
    return [
        F.count_if(_is(lx.POSITIVE)).alias("n_positive"),
        F.count_if(_is(lx.NEGATIVE)).alias("n_negative"),
        F.count_if(_is(lx.NEUTRAL)).alias("n_neutral"),
    ]


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per UTC creation day and label, with each label's share of the day."""
    labels = post_labels(spark, tables_dir, ["created_at"])
    daily = labels.groupBy(utc_day("created_at").alias("day"), "sentiment").agg(F.count(F.lit(1)).alias("n"))
    day_total = F.sum("n").over(Window.partitionBy("day"))
    return daily.withColumn("share", F.col("n") / day_total)


def sentiment_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per language code (NULL is its own group) and label."""
    labels = post_labels(spark, tables_dir, ["lang"])
    return labels.groupBy("lang", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def sentiment_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: posts, posts per label and the mean net score (pos + neg)."""
    labels = post_labels(spark, tables_dir, ["screen_name"]).where(F.col("screen_name").isNotNull())
    return labels.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        *_label_counts(),
        F.avg(F.col("pos") + F.col("neg")).alias("mean_net"),
    )


def account_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day: posts and posts per label."""
    labels = post_labels(spark, tables_dir, ["screen_name", "created_at"]).where(F.col("screen_name").isNotNull())
    return labels.groupBy("screen_name", utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"), *_label_counts()
    )


def top_accounts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most distinct posts; ties by handle (binary order)."""
    feed = tables.feed(spark, tables_dir).select("id", F.col("user.screen_name").alias("screen_name"))
    counts = feed.where(F.col("screen_name").isNotNull()).groupBy("screen_name").agg(
        F.count_distinct("id").alias("n_posts")
    )
    ranked = top_k(counts, k, [F.col("n_posts").desc(), F.col("screen_name").asc()])
    return ranked.select("rank", "screen_name", "n_posts")


def engagement_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes and reposts per label, each post counted once at its latest landing."""
    labels = post_labels(spark, tables_dir, ["favorite_count", "retweet_count"])
    return labels.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("favorite_count").alias("likes"),
        F.sum("retweet_count").alias("reposts"),
        F.avg("favorite_count").alias("avg_likes"),
    )


def _normalized_words(text_col):
    """Non-empty normalized words of a text, in order, as an array."""
    clean = tx.clean_text(tx.with_null_as_none(text_col))
    words = F.transform(tx.tokens(clean), tx.clean_token_word)
    return F.filter(words, lambda w: w != "")


def _latest_words(spark: SparkSession, tables_dir: str, words: Column) -> DataFrame:
    """The array ``words`` of each distinct post at its latest landing.

    Words hold no spaces, so they travel as one string, which takes a third of an array's memory.
    """
    posts = latest_features(spark, tables_dir, {"words": F.array_join(words, " ")})
    return posts.select(F.array_remove(F.split("words", " ", -1), "").alias("words"))


def _post_item_counts(posts: DataFrame, items: str, item: str) -> DataFrame:
    """(item, n, n_posts): occurrences and posts holding each item of an array column.

    ``posts`` has one row per post.  An item's first place in the array counts the
    post, so a task holds one sum for each item and none for each post.
    """
    marked = F.transform(items, lambda x, i: F.struct(x.alias(item), (F.array_position(items, x) == i + 1).alias("first")))
    return posts.select(F.inline(marked)).groupBy(item).agg(F.count(F.lit(1)).alias("n"), F.count_if("first").alias("n_posts"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalized words over distinct posts; ties by word."""
    counts = _post_item_counts(_latest_words(spark, tables_dir, _normalized_words(F.col("text"))), "words", "word")
    return top_k(counts, k, [F.col("n").desc(), F.col("word").asc()]).select("rank", "word", "n", "n_posts")


def top_hashtags(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most used hashtags (ASCII case folded) over distinct posts."""
    posts = latest_features(spark, tables_dir, {"tags": tx.hashtags("text")})
    counts = _post_item_counts(posts, "tags", "tag")
    return top_k(counts, k, [F.col("n").desc(), F.col("tag").asc()]).select("rank", "tag", "n", "n_posts")


def top_mentions(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most mentioned handles over distinct posts, retweet markers included."""
    posts = latest_features(spark, tables_dir, {"handles": tx.mentions("text")})
    counts = _post_item_counts(posts, "handles", "handle")
    return top_k(counts, k, [F.col("n").desc(), F.col("handle").asc()]).select(
        "rank", "handle", "n", "n_posts"
    )


def word_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each lexicon word that occurs: matching tokens, posts and total score contributed."""
    counts = _post_item_counts(_latest_words(spark, tables_dir, _normalized_words(F.col("text"))), "words", "word")
    lexicon = feed_lexicon(spark, tables_dir).where(F.col("word").rlike(lx.MATCHABLE_WORD))
    return lookup_join(counts, lexicon, "word", "inner").select(
        "word", F.col("score").cast("int").alias("score"), "n", "n_posts",
        (F.col("score").cast("long") * F.col("n")).alias("total"),
    )


def unmatched_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalized words that no lexicon word equals (hashtags left out)."""
    words = F.filter(_normalized_words(F.col("text")), lambda w: ~w.startswith("#"))
    counts = _post_item_counts(_latest_words(spark, tables_dir, words), "words", "word")
    lexicon_words = lx.load_lexicon(tables.lexicon_lines(spark, tables_dir)).select("word")
    unmatched = lookup_join(counts, lexicon_words, "word", "left_anti")
    return top_k(unmatched, k, [F.col("n").desc(), F.col("word").asc()]).select("rank", "word", "n", "n_posts")


def lexicon_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC creation day: tokens of distinct posts, tokens the lexicon scored, and the ratio."""
    feed = tables.feed(spark, tables_dir).select(
        F.monotonically_increasing_id().alias("_row"), "id", "fetched_at", "created_at", "text"
    )
    scored = lx.word_scores(
        feed, feed_lexicon(spark, tables_dir), ["_row", "id", "fetched_at", "created_at"], positions=False
    )
    per_row = scored.groupBy("_row").agg(
        F.first("id").alias("id"),
        F.first("fetched_at").alias("fetched_at"),
        F.first("created_at").alias("created_at"),
        F.count("token").alias("n_tokens"),
        F.count_if(F.col("score") != 0).alias("n_scored"),
    ).drop("_row")
    posts = tw.latest_landing(per_row, "id", "fetched_at")
    daily = posts.groupBy(utc_day("created_at").alias("day")).agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_scored").alias("n_scored")
    )
    return daily.withColumn(
        "coverage", F.when(F.col("n_tokens") > 0, F.col("n_scored") / F.col("n_tokens"))
    )


def most_negative_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` distinct posts with the lowest net score; ties by id."""
    labels = post_labels(spark, tables_dir, ["created_at", "screen_name"]).select(
        utc_day("created_at").alias("day"), "id", "screen_name", (F.col("pos") + F.col("neg")).alias("net")
    )
    ranked = top_k_per_group(labels, k, ["day"], [F.col("net").asc(), F.col("id").asc()])
    return ranked.select("day", "rank", "id", "screen_name", "net")


def retweet_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the share of distinct posts whose text starts with 'RT @'."""
    posts = latest_features(spark, tables_dir, {"is_rt": tx.is_retweet("text")})
    daily = posts.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if("is_rt").alias("n_retweets")
    )
    return daily.withColumn("share", F.col("n_retweets") / F.col("n_posts"))


def rolling_sentiment_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing (Positive - Negative) / posts for every day from first to last.

    The window runs over one row per calendar day, so its single partition holds
    as many rows as the span has days, whatever the data volume.
    """
    labels = post_labels(spark, tables_dir, ["created_at"])
    daily = labels.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is(lx.POSITIVE)).alias("n_pos"), F.count_if(_is(lx.NEGATIVE)).alias("n_neg")
    )
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day"))
    filled = calendar.join(daily, "day", "left").na.fill(0, ["n", "n_pos", "n_neg"])
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    rolled = filled.select(
        "day",
        F.sum("n").over(w).alias("n_posts"),
        (F.sum("n_pos").over(w) - F.sum("n_neg").over(w)).alias("_net"),
    )
    return rolled.select(
        "day", "n_posts", F.when(F.col("n_posts") > 0, F.col("_net") / F.col("n_posts")).alias("net_share")
    )


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC creation hour: landed rows, distinct posts and distinct accounts."""
    feed = tables.feed(spark, tables_dir).select("id", "created_at", F.col("user.screen_name").alias("sn"))
    return feed.groupBy(utc_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_posts"),
        F.count_distinct("sn").alias("n_accounts"),
    )


def repeated_texts(spark: SparkSession, tables_dir: str, min_posts: int = 3) -> DataFrame:
    """Cleaned texts shared by at least ``min_posts`` distinct posts, with accounts and time span."""
    posts = latest_features(spark, tables_dir, {"clean": tx.strip_whitespace(tx.clean_text("text"))})
    groups = posts.where(F.col("clean").isNotNull() & (F.col("clean") != "")).groupBy("clean").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("screen_name").alias("n_accounts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return groups.where(F.col("n_posts") >= min_posts)


def engagement_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For posts landed at two or more times: like and repost change from first to last landing."""
    feed = tables.feed(spark, tables_dir).select("id", "fetched_at", "favorite_count", "retweet_count")
    landings = feed.groupBy("id", "fetched_at").agg(
        F.first("favorite_count").alias("fav"), F.first("retweet_count").alias("rt")
    )
    per_post = landings.groupBy("id").agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_landings"),
        (F.max_by("fav", "fetched_at") - F.min_by("fav", "fetched_at")).alias("like_gain"),
        (F.max_by("rt", "fetched_at") - F.min_by("rt", "fetched_at")).alias("repost_gain"),
    )
    return per_post.where(F.col("n_landings") >= 2)


def arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing day: rows, the largest and the lower-median lag, and rows over 1 h and 1 day."""
    feed = tables.feed(spark, tables_dir).select("created_at", "fetched_at")
    lag_us = F.unix_micros("fetched_at") - F.unix_micros("created_at")
    counted = feed.groupBy(utc_day("fetched_at").alias("day"), seconds_between("fetched_at", "created_at").alias("lag_s")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lag_us > 3_600_000_000).alias("over_1h"),
        F.count_if(lag_us > 86_400_000_000).alias("over_1d"),
    )
    # The lower median is the first lag by which half of the day's known lags are reached.
    known = F.when(F.col("lag_s").isNotNull(), F.col("n"))
    upto = F.sum(known).over(Window.partitionBy("day").orderBy(F.col("lag_s").asc_nulls_last()))
    half = F.sum(known).over(Window.partitionBy("day")) / 2
    return counted.withColumn("reached", F.when(upto >= half, F.col("lag_s"))).groupBy("day").agg(
        F.sum("n").alias("n_rows"),
        F.max("lag_s").alias("max_lag_s"),
        F.min("reached").alias("median_lag_s"),
        F.sum("over_1h").alias("n_over_1h"),
        F.sum("over_1d").alias("n_over_1d"),
    )


def sentiment_by_hashtag(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Label counts of distinct posts for each of the ``k`` most used hashtags.

    Labels and tags are computed per landing and reduced to each post's latest
    landing separately (only keys go through the token explode), then meet on
    id.  One aggregate per tag yields its occurrences and its posts per label,
    so the top-k cut and the counts come from the same pass.
    """
    labels = post_labels(spark, tables_dir, []).select("id", "sentiment")
    tags = latest_features(spark, tables_dir, {"tags": tx.hashtags("text")}).select("id", "tags")
    per_post = tags.join(labels, "id").select("id", "sentiment", F.explode("tags").alias("tag")).groupBy(
        "id", "tag"
    ).agg(F.first("sentiment").alias("sentiment"), F.count(F.lit(1)).alias("_occ"))
    per_tag = per_post.groupBy("tag").agg(F.sum("_occ").alias("n_occ"), *_label_counts())
    top = per_tag.orderBy(F.col("n_occ").desc(), F.col("tag").asc()).limit(k)
    long = top.select(
        "tag",
        F.explode(
            F.array(
                F.struct(F.lit(lx.POSITIVE).alias("sentiment"), F.col("n_positive").alias("n")),
                F.struct(F.lit(lx.NEGATIVE).alias("sentiment"), F.col("n_negative").alias("n")),
                F.struct(F.lit(lx.NEUTRAL).alias("sentiment"), F.col("n_neutral").alias("n")),
            )
        ).alias("c"),
    )
    return long.select("tag", "c.sentiment", "c.n").where(F.col("n") > 0)


def approx_distinct_accounts_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC creation day: exact rows and a HyperLogLog++ estimate of distinct accounts."""
    feed = tables.feed(spark, tables_dir).select("created_at", F.col("user.screen_name").alias("sn"))
    return feed.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("sn", rsd).alias("approx_accounts")
    )


def approx_engagement_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per label, approximate 50th, 90th and 99th percentile of likes over distinct posts.

    A Greenwald-Khanna sketch per group: rank error at most n / accuracy, and every
    returned value is one of the group's values.
    """
    labels = post_labels(spark, tables_dir, ["favorite_count"]).where(
        F.col("favorite_count").isNotNull()
    )
    q = F.percentile_approx("favorite_count", [0.5, 0.9, 0.99], accuracy)
    out = labels.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "sentiment", "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def sample_posts_by_label(
    spark: SparkSession,
    tables_dir: str,
    fractions: dict[str, float] | None = None,
    seed: int = 17,
) -> DataFrame:
    """A reproducible stratified sample of distinct posts for human review, with their text.

    The keep decision hashes the post id with the seed, so all landings of a post
    agree and the feed is cut to the largest fraction before anything is scored
    or shuffled.  The text is attached to the sampled posts afterwards by their
    (id, fetched_at), so it never goes through the token explode.
    """
    fractions = fractions or {lx.POSITIVE: 0.05, lx.NEGATIVE: 0.05, lx.NEUTRAL: 0.05}
    bucket = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1_000_000)).cast("double") / 1_000_000
    candidates = tables.feed(spark, tables_dir).where(bucket < F.lit(max(fractions.values())))
    rows = candidates.select(
        "id", "fetched_at", F.col("user.screen_name").alias("screen_name"), "created_at", "text"
    )
    carry = ["id", "fetched_at", "screen_name", "created_at"]
    labelled = lx.label_texts(rows, feed_lexicon(spark, tables_dir), carry=carry)
    posts = tw.latest_landing(labelled, "id", "fetched_at")
    sampled = tw.sample_by_key(posts, fractions, "sentiment", "id", seed)
    texts = rows.select("id", "fetched_at", "text").dropDuplicates(["id", "fetched_at"])
    return sampled.join(texts, ["id", "fetched_at"]).select(
        "sentiment", "id", "screen_name", "created_at", "pos", "neg", "text"
    )


def relabelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose first and latest landing have different lexicon labels, with both texts.

    At equal times a feed landing comes before one of an edited post.  Labels are
    compared first, so only the texts of relabelled posts meet them again.
    """
    def landings(table: DataFrame, edited: int) -> DataFrame:
        return table.select("id", "fetched_at", F.lit(edited).alias("edited"), "text")

    both = landings(tables.feed(spark, tables_dir), 0).union(landings(tables.edited_landings(spark, tables_dir), 1))
    labelled = lx.label_texts(both, feed_lexicon(spark, tables_dir), carry=["id", "fetched_at", "edited"])
    at = F.struct("fetched_at", "edited")
    changed = labelled.groupBy("id").agg(
        F.min(at).alias("first"), F.max(at).alias("last"),
        F.min_by("sentiment", at).alias("first_sentiment"), F.max_by("sentiment", at).alias("last_sentiment"),
    ).where("first_sentiment != last_sentiment")
    ends = both.join(changed, "id").where((at == F.col("first")) | (at == F.col("last")))
    texts = ends.groupBy("id", "first", "last", "first_sentiment", "last_sentiment").agg(
        F.min_by("text", at).alias("first_text"), F.max_by("text", at).alias("last_text")
    )
    return texts.select(
        "id", F.col("first.fetched_at").alias("first_at"), F.col("last.fetched_at").alias("last_at"),
        "first_sentiment", "last_sentiment", "first_text", "last_text",
    )


def daily_word_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and scored word: how far the word moved the mean net score per post since the day before.

    Only days that follow a day with posts have rows; all posts of a day count in its mean.
    """
    posts = latest_features(spark, tables_dir, {"words": _normalized_words(F.col("text"))}).select(
        utc_day("created_at").alias("day"), "words"
    )
    per_day = posts.groupBy("day").agg(F.count(F.lit(1)).alias("posts"))
    words = lx.lookup_scores(posts.select("day", F.explode("words").alias("word")), feed_lexicon(spark, tables_dir))
    counts = words.where("score != 0").groupBy("day", "word", "score").agg(F.count(F.lit(1)).alias("n"))
    # A day's counts stand once for the day itself and once for the day after.
    sides = F.explode(F.array(
        F.struct("day", F.col("n").alias("n"), F.lit(0).cast("long").alias("n_before")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("n"), F.col("n").alias("n_before")),
    ))
    pairs = counts.select("word", "score", sides.alias("at")).groupBy(F.col("at.day").alias("day"), "word", "score").agg(
        F.sum("at.n").alias("n"), F.sum("at.n_before").alias("n_before")
    )
    before = per_day.select(F.date_add("day", 1).alias("day"), F.col("posts").alias("posts_before"))
    shift = F.col("score") * (F.col("n") / F.col("posts") - F.col("n_before") / F.col("posts_before"))
    return pairs.join(per_day, "day").join(before, "day").select("day", "word", "score", "n", "n_before", shift.alias("shift"))


def approx_top_words(spark: SparkSession, tables_dir: str, support: float = 0.005, counters: int = 10_000) -> DataFrame:
    """Words making up at least ``support`` of all normalized words, from one bounded-memory pass.

    Every landing counts.  The sketch keeps ``counters`` words, so memory does not
    grow with the vocabulary, and it returns the 2 / support most frequent ones:
    more than can reach the support.
    """
    feed = tables.feed(spark, tables_dir).select("text")
    words = feed.select(F.explode(_normalized_words(F.col("text"))).alias("word"))
    sketch = words.agg(
        F.expr(f"approx_top_k(word, {int(2 / support)}, {counters})").alias("top"), F.count("word").alias("total")
    )
    top = sketch.select("total", F.explode("top").alias("top"))
    return top.where(F.col("top.count") >= support * F.col("total")).select(
        F.col("top.item").alias("word"), F.col("top.count").alias("est_n")
    )


def negated_positive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positively scored words that directly follow a negator ('not', 'no', 'never') in distinct posts.

    The lexicon scores every word on its own, so 'not good' still adds the score
    of 'good'.  Per such word: how often it follows a negator, in how many posts,
    and the positive score those occurrences added anyway (score_added), which
    shows where a negation rule would change labels most.
    """
    clean = tx.clean_text(tx.with_null_as_none(F.col("text")))
    words = F.transform(tx.tokens(clean), tx.clean_token_word)
    posts = latest_features(spark, tables_dir, {"words": words})
    pairs = posts.select("id", F.explode(F.arrays_zip(
        F.col("words").alias("first"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("second")
    )).alias("pair"))
    negated = pairs.where(F.col("pair.first").isin(*lx.NEGATORS) & F.col("pair.second").isNotNull()).select(
        "id", F.col("pair.second").alias("word")
    )
    per_post = negated.groupBy("id", "word").agg(F.count(F.lit(1)).alias("_occ"))
    lexicon = feed_lexicon(spark, tables_dir).where(F.col("score") > 0)
    scored = lookup_join(per_post, lexicon, "word", "inner")
    out = scored.groupBy("word", "score").agg(F.sum("_occ").alias("n_negated"), F.count(F.lit(1)).alias("n_posts"))
    return out.select(
        "word", F.col("score").cast("int").alias("score"), "n_negated", "n_posts",
        (F.col("score").cast("long") * F.col("n_negated")).alias("score_added"),
    )

# DuckDB restatements of the reports; the test suite compares each report with its SQL.

DAILY_SENTIMENT_SQL = f"""WITH {sq.post_labels_cte()},
daily AS (
    SELECT {sq.utc_day_sql("created_at")} AS day, sentiment, count(*) AS n FROM post_labels GROUP BY ALL
)
SELECT day, sentiment, n, n / sum(n) OVER (PARTITION BY day) AS share FROM daily"""

SENTIMENT_BY_LANGUAGE_SQL = f"""WITH {sq.post_labels_cte()}
SELECT lang, sentiment, count(*) AS n FROM post_labels GROUP BY ALL"""

SENTIMENT_BY_ACCOUNT_SQL = f"""WITH {sq.post_labels_cte()}
SELECT screen_name, count(*) AS n_posts,
       count(*) FILTER (WHERE sentiment = 'Positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'Negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS n_neutral,
       avg(pos + neg) AS mean_net
FROM post_labels WHERE screen_name IS NOT NULL GROUP BY screen_name"""

ACCOUNT_DAILY_SENTIMENT_SQL = f"""WITH {sq.post_labels_cte()}
SELECT screen_name, {sq.utc_day_sql("created_at")} AS day, count(*) AS n_posts,
       count(*) FILTER (WHERE sentiment = 'Positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'Negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS n_neutral
FROM post_labels WHERE screen_name IS NOT NULL GROUP BY ALL"""

TOP_ACCOUNTS_SQL = """WITH counts AS (
    SELECT "user".screen_name AS screen_name, count(DISTINCT id) AS n_posts
    FROM tweet_feed WHERE "user".screen_name IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, screen_name) AS INTEGER) AS rank, screen_name, n_posts
FROM counts ORDER BY n_posts DESC, screen_name LIMIT 20"""

ENGAGEMENT_BY_SENTIMENT_SQL = f"""WITH {sq.post_labels_cte("favorite_count, retweet_count")}
SELECT sentiment, count(*) AS n_posts, CAST(sum(favorite_count) AS BIGINT) AS likes,
       CAST(sum(retweet_count) AS BIGINT) AS reposts, avg(favorite_count) AS avg_likes
FROM post_labels GROUP BY sentiment"""


def _item_rank_sql(items_expr: str, item: str, k: int, exclude_hash: bool = False) -> str:
    where = f"WHERE NOT starts_with({item}, '#')" if exclude_hash else ""
    return f"""WITH {sq.latest_feed_cte()},
items AS (SELECT id, unnest({items_expr}) AS {item} FROM latest_feed),
counts AS (
    SELECT {item}, count(*) AS n, count(DISTINCT id) AS n_posts FROM items {where} GROUP BY {item}
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, {item}) AS INTEGER) AS rank, {item}, n, n_posts
FROM counts ORDER BY n DESC, {item} LIMIT {k}"""


_HASHTAGS = "list_transform(regexp_extract_all(text, '(^|[^A-Za-z0-9_])(#[A-Za-z0-9_]+)', 2), lambda t: lower(t))"
_MENTIONS = "regexp_extract_all(text, '(^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 2)"

TOP_WORDS_SQL = _item_rank_sql(sq.words_sql("text"), "word", 100)
TOP_HASHTAGS_SQL = _item_rank_sql(_HASHTAGS, "tag", 50)
TOP_MENTIONS_SQL = _item_rank_sql(_MENTIONS, "handle", 50)

WORD_CONTRIBUTIONS_SQL = f"""WITH {sq.LEXICON_CTE}, {sq.latest_feed_cte()},
items AS (SELECT id, unnest({sq.words_sql("text")}) AS word FROM latest_feed)
SELECT m.word, CAST(m.score AS INTEGER) AS score, count(*) AS n, count(DISTINCT i.id) AS n_posts,
       CAST(m.score * count(*) AS BIGINT) AS total
FROM items i JOIN matchable m ON m.word = i.word GROUP BY m.word, m.score"""

UNMATCHED_WORDS_SQL = f"""WITH {sq.LEXICON_CTE}, {sq.latest_feed_cte()},
items AS (SELECT id, unnest({sq.words_sql("text")}) AS word FROM latest_feed),
counts AS (
    SELECT word, count(*) AS n, count(DISTINCT id) AS n_posts FROM items
    WHERE NOT starts_with(word, '#') AND word NOT IN (SELECT word FROM lexicon WHERE word IS NOT NULL)
    GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n, n_posts
FROM counts ORDER BY n DESC, word LIMIT 100"""

LEXICON_COVERAGE_DAILY_SQL = f"""WITH {sq.LEXICON_CTE}, {sq.latest_feed_cte()},
posts AS (SELECT row_number() OVER () AS rid, created_at, text FROM latest_feed),
toks AS (
    SELECT rid, unnest(regexp_extract_all({sq.clean_sql("coalesce(text, 'None')")}, '[^{sq.WS}]+')) AS token FROM posts
),
scored AS (
    SELECT t.rid, coalesce(m.score, 0) AS score FROM toks t
    LEFT JOIN matchable m ON m.word = lower(regexp_extract(t.token, '^#?[a-zA-Z_]*'))
),
per_post AS (
    SELECT p.rid, p.created_at, count(s.rid) AS n_tokens, count(s.rid) FILTER (WHERE s.score <> 0) AS n_scored
    FROM posts p LEFT JOIN scored s ON s.rid = p.rid GROUP BY p.rid, p.created_at
)
SELECT {sq.utc_day_sql("created_at")} AS day, CAST(sum(n_tokens) AS BIGINT) AS n_tokens,
       CAST(sum(n_scored) AS BIGINT) AS n_scored,
       CASE WHEN sum(n_tokens) > 0 THEN sum(n_scored) / sum(n_tokens) END AS coverage
FROM per_post GROUP BY 1"""

MOST_NEGATIVE_POSTS_SQL = f"""WITH {sq.post_labels_cte()},
ranked AS (
    SELECT {sq.utc_day_sql("created_at")} AS day, id, screen_name, pos + neg AS net,
           CAST(row_number() OVER (PARTITION BY {sq.utc_day_sql("created_at")} ORDER BY pos + neg, id) AS INTEGER) AS rank
    FROM post_labels
)
SELECT day, rank, id, screen_name, net FROM ranked WHERE rank <= 10"""

RETWEET_SHARE_DAILY_SQL = f"""WITH {sq.latest_feed_cte()}
SELECT {sq.utc_day_sql("created_at")} AS day, count(*) AS n_posts,
       count(*) FILTER (WHERE starts_with(text, 'RT @')) AS n_retweets,
       count(*) FILTER (WHERE starts_with(text, 'RT @')) / count(*) AS share
FROM latest_feed GROUP BY 1"""

ROLLING_SENTIMENT_7D_SQL = f"""WITH {sq.post_labels_cte()},
daily AS (
    SELECT {sq.utc_day_sql("created_at")} AS day, count(*) AS n,
           count(*) FILTER (WHERE sentiment = 'Positive') AS n_pos,
           count(*) FILTER (WHERE sentiment = 'Negative') AS n_neg
    FROM post_labels GROUP BY 1
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
),
filled AS (
    SELECT c.day, coalesce(d.n, 0) AS n, coalesce(d.n_pos, 0) AS n_pos, coalesce(d.n_neg, 0) AS n_neg
    FROM calendar c LEFT JOIN daily d ON d.day = c.day
),
rolled AS (
    SELECT day,
           sum(n) OVER w AS n_posts, sum(n_pos) OVER w - sum(n_neg) OVER w AS net
    FROM filled WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
)
SELECT day, CAST(n_posts AS BIGINT) AS n_posts, CASE WHEN n_posts > 0 THEN net / n_posts END AS net_share FROM rolled"""

HOURLY_ACTIVITY_SQL = """SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour, count(*) AS n_rows,
       count(DISTINCT id) AS n_posts, count(DISTINCT "user".screen_name) AS n_accounts
FROM tweet_feed GROUP BY 1"""

REPEATED_TEXTS_SQL = f"""WITH {sq.latest_feed_cte()},
cleaned AS (
    SELECT id, "user".screen_name AS screen_name, created_at,
           regexp_replace({sq.clean_sql("text")}, '^[{sq.WS}]+|[{sq.WS}]+$', '', 'g') AS clean
    FROM latest_feed WHERE text IS NOT NULL
)
SELECT clean, count(*) AS n_posts, count(DISTINCT screen_name) AS n_accounts,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM cleaned WHERE clean <> '' GROUP BY clean HAVING count(*) >= 3"""

ENGAGEMENT_GROWTH_SQL = """WITH landings AS (
    SELECT id, fetched_at, any_value(favorite_count) AS fav, any_value(retweet_count) AS rt
    FROM tweet_feed GROUP BY id, fetched_at
),
per_post AS (
    SELECT id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_landings
    FROM landings GROUP BY id HAVING count(*) >= 2
)
SELECT p.id, p.first_at, p.last_at, p.n_landings,
       l2.fav - l1.fav AS like_gain, l2.rt - l1.rt AS repost_gain
FROM per_post p
JOIN landings l1 ON l1.id = p.id AND l1.fetched_at = p.first_at
JOIN landings l2 ON l2.id = p.id AND l2.fetched_at = p.last_at"""

ARRIVAL_LAG_REPORT_SQL = f"""WITH lags AS (
    SELECT {sq.utc_day_sql("fetched_at")} AS day,
           epoch_us(fetched_at) - epoch_us(created_at) AS lag_us,
           CAST(floor((epoch_us(fetched_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lag_s
    FROM tweet_feed
)
SELECT day, count(*) AS n_rows, max(lag_s) AS max_lag_s,
       CAST(quantile_disc(lag_s, 0.5) AS BIGINT) AS median_lag_s,
       count(*) FILTER (WHERE lag_us > 3600000000) AS n_over_1h,
       count(*) FILTER (WHERE lag_us > 86400000000) AS n_over_1d
FROM lags GROUP BY day"""

SENTIMENT_BY_HASHTAG_SQL = f"""WITH {sq.post_labels_cte()},
{sq.latest_feed_cte()},
items AS (SELECT id, unnest({_HASHTAGS}) AS tag FROM latest_feed),
counts AS (SELECT tag, count(*) AS n FROM items GROUP BY tag),
top AS (SELECT tag FROM counts ORDER BY n DESC, tag LIMIT 50),
tagged AS (SELECT DISTINCT i.id, i.tag FROM items i JOIN top t ON t.tag = i.tag)
SELECT g.tag, p.sentiment, count(*) AS n FROM tagged g JOIN post_labels p ON p.id = g.id GROUP BY ALL"""


NEGATED_POSITIVE_WORDS_SQL = f"""WITH {sq.LEXICON_CTE}, {sq.latest_feed_cte()},
post_words AS (
    SELECT id, list_transform(regexp_extract_all({sq.clean_sql("coalesce(text, 'None')")}, '[^{sq.WS}]+'),
                              lambda t: lower(regexp_extract(t, '^#?[a-zA-Z_]*'))) AS words
    FROM latest_feed
),
pairs AS (
    SELECT id, unnest(list_zip(words, words[2:])) AS pair FROM post_words
),
negated AS (
    SELECT id, pair[2] AS word FROM pairs WHERE pair[1] IN ('not', 'no', 'never') AND pair[2] IS NOT NULL
)
SELECT f.word, CAST(f.score AS INTEGER) AS score, count(*) AS n_negated, count(DISTINCT n.id) AS n_posts,
       CAST(f.score * count(*) AS BIGINT) AS score_added
FROM negated n JOIN flipped f ON f.word = n.word WHERE f.score > 0 GROUP BY f.word, f.score"""
