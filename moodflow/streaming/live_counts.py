"""Daily label counts of distinct posts that stay right while posts land again and are edited.

Every post counts once, by its latest landing.  The stream keeps, for each post, the
landing that counts at present.  When a later one arrives it takes the post out of its
old day and label and adds it to the new ones; what is older or the same changes
nothing.  So the totals do not depend on the order in which landings arrive.  Posts are
kept in groups by a hash of their ids, as a call for each single post would take far
longer than the work in it.

Landings come as the label tables that ``jobs.label_stream`` writes.  The changes of each
micro-batch are stored under its number, and a batch repeated after a failure replaces
its own changes; the counts are the sum of all changes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from moodflow.functions.time import utc_day
from moodflow.operators import lexicon as lx
from moodflow.plans import sql_fragments as sq
from moodflow.streaming.jobs import LABEL_SCHEMA

LABELS = (lx.POSITIVE, lx.NEGATIVE, lx.NEUTRAL)

# Groups of posts.  A checkpoint keeps the groups that it began with, so this number must not change.
GROUPS = 4096

# Of a post: when its latest landing was, from which source, and where it counts (the label by its place in LABELS).
COUNTED = np.dtype([("id", "<i8"), ("landed", "<i8"), ("source", "<i4"), ("day", "<i4"), ("label", "i1")])
CHANGES = "day date, sentiment string, n long"


def _recount(key: tuple, landings: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest landing of each post of a group, and say where posts were added and taken away."""
    before = np.frombuffer(state.get[0], COUNTED) if state.exists else np.zeros(0, COUNTED)
    found = [before]
    for rows in landings:
        found.append(np.empty(len(rows), COUNTED))
        for name in COUNTED.names:
            found[-1][name] = rows[name]
    posts = np.concatenate(found)
    # Of equal landings the first one stays.
    posts = posts[np.lexsort((-np.arange(len(posts)), posts["source"], posts["landed"], posts["id"]))]
    latest = posts[np.r_[posts["id"][1:] != posts["id"][:-1], True]]
    if np.array_equal(latest, before):
        return
    state.update((latest.tobytes(),))
    places = np.concatenate([x["day"].astype(np.int64) * len(LABELS) + x["label"] for x in (latest, before)])
    places, at = np.unique(places, return_inverse=True)
    n = np.bincount(at[: len(latest)], minlength=len(places)) - np.bincount(at[len(latest) :], minlength=len(places))
    places, n = places[n != 0], n[n != 0]
    if len(n):
        yield pd.DataFrame({"day": (places // len(LABELS)).astype(np.int32), "label": (places % len(LABELS)).astype(np.int32), "n": n})


def daily_count_stream(
    spark: SparkSession,
    labels_dirs: Sequence[str],
    changes_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Read labelled landings as they are stored and keep the changes of the daily counts in ``changes_dir``.

    Where two landings of a post have the same time, that of the later folder in
    ``labels_dirs`` counts.  State holds 25 bytes for each post; for very many
    posts, set the session's state store to the one that keeps it on disk.
    """
    reader = spark.readStream.schema(LABEL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    labels = F.array(*map(F.lit, LABELS))
    landings = None
    for source, folder in enumerate(labels_dirs):
        rows = reader.parquet(folder).select(
            F.when(F.col("id").isNull(), GROUPS).otherwise(F.pmod(F.xxhash64("id"), F.lit(GROUPS))).alias("group"),
            F.coalesce("id", F.lit(0)).alias("id"),
            F.unix_micros("fetched_at").alias("landed"), F.lit(source).alias("source"),
            F.unix_date(utc_day("created_at")).alias("day"), (F.array_position(labels, F.col("sentiment")) - 1).alias("label"),
        )
        landings = rows if landings is None else landings.union(rows)
    changes = landings.groupBy("group").applyInPandasWithState(
        _recount, "day int, label int, n long", "posts binary", "append", GroupStateTimeout.NoTimeout
    )
    changes = changes.select(F.date_from_unix_date("day").alias("day"), F.get(labels, F.col("label")).alias("sentiment"), "n")

    def store(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("day", "sentiment").agg(F.sum("n").alias("n")).where("n != 0")
        summed.write.mode("overwrite").parquet(f"{changes_dir}/batch_id={batch_id}")

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_daily_counts(spark: SparkSession, changes_dir: str) -> DataFrame:
    """(day, sentiment, n) as of the last stored batch; where no post counts there is no row."""
    changes = spark.read.schema(f"{CHANGES}, batch_id long").parquet(changes_dir)
    return changes.groupBy("day", "sentiment").agg(F.sum("n").alias("n")).where("n != 0")


# The same counts from all landings at once, in DuckDB SQL.
LIVE_DAILY_COUNTS_SQL = f"""WITH {sq.LEXICON_CTE},
landings AS (
    SELECT row_number() OVER () AS rid, * FROM (
        SELECT id, fetched_at, created_at, 0 AS source, text FROM tweet_feed
        UNION ALL SELECT id, fetched_at, created_at, 1, text FROM edited_landings
    )
),
{sq.scored_rows_cte("landings", "id, fetched_at, created_at, source")},
latest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, source DESC) AS place FROM doc_scores
)
SELECT {sq.utc_day_sql("created_at")} AS day, sentiment, count(*) AS n FROM latest WHERE place = 1 GROUP BY ALL"""
