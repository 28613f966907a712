"""A SparkSession configured the way the jobs expect, for scripts and tests.

On a cluster, pass your own session; the jobs only need adaptive execution on
and ``spark.checkpoint.dir`` pointing at a shared folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "moodflow") -> SparkSession:
    """A local session: UTC, adaptive execution, no web UI, a private checkpoint folder."""
    checkpoint = tempfile.mkdtemp(prefix="moodflow-ckpt-")
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoint)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
