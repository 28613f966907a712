"""Quality jobs write a clean table and a quarantine table in one pass."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodflow.plans import quality


def test_feed_split_into_clean_and_quarantine(spark, small_tables, tmp_path):
    out = str(tmp_path / "feed_quality")
    rows = quality.validate_feed(spark, small_tables, out).count()
    clean = spark.read.parquet(f"{out}/status=clean")
    quarantine = spark.read.parquet(f"{out}/status=quarantine")
    assert clean.count() + quarantine.count() == rows
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"no_user", "no_text", "future_created", "no_lang"}
    assert "text" in clean.columns and "user" in clean.columns


def test_training_posts_counts_add_up(spark, small_tables, tmp_path):
    counts = {r.reason: r.n for r in quality.validate_training_posts(spark, small_tables, str(tmp_path / "t")).collect()}
    total = spark.read.parquet(f"{small_tables}/training_posts.parquet").count()
    assert sum(counts.values()) == total and counts["ok"] > 0
