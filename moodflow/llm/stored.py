"""Intermediate tables written to the shared checkpoint folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodflow.sources.storage import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows of ``df`` from a Parquet table on shared storage, so that no lost executor makes them be computed again."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shards(df: DataFrame, factor: int = 4) -> int:
    """Into how many parts packed arrays are dealt: in proportion to the session's shuffle partitions."""
    return factor * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
