"""How the sentiment counts of each day were revised as late and edited posts landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions.time import utc_day
from moodflow.operators import lexicon as lx
from moodflow.plans import sql_fragments as sq
from moodflow.plans.sentiment import feed_lexicon
from moodflow.sources import sinks, tables
from moodflow.sources.storage import work_dir

LABELS = (lx.POSITIVE, lx.NEGATIVE, lx.NEUTRAL)


def count_changes(landings: DataFrame) -> DataFrame:
    """By how much each date's landings change the posts counted per day and label: (known_on, day, sentiment, change).

    ``landings`` has id, place (a number that orders a post's landings), known_on,
    day and sentiment.  Every date with a landing has a row, if only with change 0.
    """
    # Day and label in one number, so that a post's landings are reduced by hashing.
    label = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("sentiment")) - 1
    counted = landings.select("id", "known_on", "place", (F.unix_date("day") * len(LABELS) + label).alias("at"))
    by_date = counted.groupBy("id", "known_on").agg(F.max_by("at", "place").alias("at"))
    before = F.lag("at").over(Window.partitionBy("id").orderBy("known_on"))
    sides = F.array(F.struct("at", F.lit(1).alias("change")), F.struct(F.col("before").alias("at"), F.lit(-1).alias("change")))
    changes = by_date.withColumn("before", before).select("known_on", F.explode(sides).alias("side")).where("side.at is not null")
    summed = changes.groupBy("known_on", "side.at").agg(F.sum("side.change").alias("change"))
    kind = F.pmod("at", F.lit(len(LABELS)))
    return summed.select(
        "known_on",
        F.date_from_unix_date(((F.col("at") - kind) / len(LABELS)).cast("int")).alias("day"),
        F.element_at(F.array(*[F.lit(x) for x in LABELS]), (kind + 1).cast("int")).alias("sentiment"),
        "change",
    )


def counts_by_date(changes: DataFrame) -> DataFrame:
    """(day, known_on, sentiment, n) for every date with landings, from the stored changes of ``count_changes``.

    The changes are a few rows for each pair of dates, however many posts there are.
    """
    dates = changes.select("known_on").distinct()
    last = dates.agg(F.max("known_on")).first()[0]
    own = Window.partitionBy("day", "sentiment").orderBy("known_on")
    until = F.coalesce(F.date_sub(F.lead("known_on").over(own), 1), F.lit(last).cast("date"))
    totals = changes.select("day", "sentiment", "known_on", until.alias("until"), F.sum("change").over(own).alias("n")).where("n > 0")
    return (
        totals.select("day", "sentiment", "n", F.explode(F.sequence("known_on", "until")).alias("known_on"))
        .join(dates, "known_on", "left_semi")
        .select("day", "known_on", "sentiment", "n")
    )


def sentiment_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation day and date of knowledge: the posts of each label, by what had landed at the end of that date.

    A post counts once, by its latest landing so far; at equal times that of an edited post counts.
    """
    landings = None
    for edited, table in enumerate((tables.feed(spark, tables_dir), tables.edited_landings(spark, tables_dir))):
        rows = table.select(
            "id", (F.unix_micros("fetched_at") * 2 + edited).alias("place"),
            utc_day("fetched_at").alias("known_on"), utc_day("created_at").alias("day"), "text",
        )
        landings = rows if landings is None else landings.union(rows)
    labelled = lx.label_texts(landings, feed_lexicon(spark, tables_dir), carry=["id", "place", "known_on", "day"])
    return counts_by_date(sinks.store_table(count_changes(labelled), work_dir(spark, "count_changes")))


# The same counts in DuckDB SQL: every post is looked up anew for every date.
SENTIMENT_REVISIONS_SQL = f"""WITH {sq.LEXICON_CTE},
landings AS (
    SELECT row_number() OVER () AS rid, * FROM (
        SELECT id, fetched_at, created_at, 0 AS edited, text FROM tweet_feed
        UNION ALL SELECT id, fetched_at, created_at, 1, text FROM edited_landings
    )
),
{sq.scored_rows_cte("landings", "id, fetched_at, created_at, edited")},
dates AS (SELECT DISTINCT {sq.utc_day_sql("fetched_at")} AS known_on FROM landings),
known AS (
    SELECT known_on, created_at, sentiment, row_number() OVER (PARTITION BY known_on, id ORDER BY fetched_at DESC, edited DESC) AS place
    FROM dates JOIN doc_scores ON {sq.utc_day_sql("fetched_at")} <= known_on
)
SELECT {sq.utc_day_sql("created_at")} AS day, known_on, sentiment, count(*) AS n FROM known WHERE place = 1 GROUP BY ALL"""
