"""Exact deduplication against an index of text digests that lasts from batch to batch.

The index is a table of all distinct digests seen so far, bucketed and sorted by
digest, with the document that stays for each.  A new batch is reduced to its
distinct digests, which are dealt out like the buckets; an anti-join of sorted
digests finds those that the index lacks, and they are appended.  So the index
itself is never shuffled or rewritten, however large it has grown.

Texts are the same if they are equal after lower-casing A-Z; a null text counts
as empty.
"""

from __future__ import annotations

import string
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.hot_keys import join_groups
from moodflow.llm.stored import stored


class DigestIndex(NamedTuple):
    """An opened index: the name of its table in the session's catalog."""

    table: str


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> DigestIndex:
    """The index stored at ``path``, or a new one there.

    A new index gets ``buckets`` buckets (the session's shuffle partitions by
    default) and keeps that number; each should fit a task's memory when sorted.
    """
    layout = f"{path}/layout"
    try:
        buckets = spark.read.schema("buckets int").parquet(layout).first().buckets
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(layout)
    table = f"digest_index_{uuid.uuid4().hex}"
    location = f"{path}/digests".replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return DigestIndex(table)


def text_digests(docs: DataFrame) -> DataFrame:
    """(digest, doc_id, copies) of ``docs`` (doc_id, text), stored; repeated rows of a document are counted in ``copies``."""
    lowered = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    digest = F.unhex(F.sha2(lowered.cast("binary"), 256))
    found = docs.select(digest.alias("digest"), F.col("doc_id").cast("long").alias("doc_id"))
    return stored(found.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("copies")), "digests")


def add_digests(index: DigestIndex, digests: DataFrame) -> None:
    """Append the digests that the index lacks; of a batch's documents with one text the largest id stays.

    What is in the index stays as it is, so adding a batch once more changes nothing.
    """
    firsts = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    known = digests.sparkSession.table(index.table).select("digest")
    firsts.join(known.hint("merge"), "digest", "left_anti").write.insertInto(index.table)


def look_up(index: DigestIndex, digests: DataFrame) -> DataFrame:
    """One row for each document row whose text the index holds.

    Columns: doc_id, digest, keep_id (the document that stays for this text),
    group_size (rows of ``digests`` with this text) and kept.  Of repeated rows of
    the document that stays, one is kept; a null id is kept where all ids are null.
    """
    groups = digests.groupBy("digest").agg(F.sum("copies").alias("group_size"))
    groups = stored(groups.join(digests.sparkSession.table(index.table).hint("merge"), "digest"), "digest_groups")
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    found = join_groups(digests, groups, "digest", "group_size", total)
    found = found.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return found.select("doc_id", "digest", "keep_id", "group_size", kept.alias("kept"))
