"""Scans conform to the declared schemas; sinks replace in full."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commitlens.sources import io
from commitlens.sources.schemas import COMMIT_SCHEMA


def test_extra_columns_are_dropped_and_order_is_declared(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/commits.parquet")
    shuffled = raw.select(*reversed(raw.columns)).withColumn("extra", F.lit(1))
    path = str(tmp_path / "commits")
    shuffled.write.parquet(path)
    scanned = io.source_commit(spark, path)
    assert scanned.schema == COMMIT_SCHEMA
    assert scanned.count() == raw.count()


def test_missing_column_is_an_error(spark, small_dir, tmp_path):
    path = str(tmp_path / "repos")
    spark.read.parquet(f"{small_dir}/repositories.parquet").drop("private").write.parquet(path)
    with pytest.raises(io.MissingColumnError):
        io.source_repository(spark, path)


def test_text_timestamps_keep_their_wall_clock(spark):
    text = spark.createDataFrame(
        [("abc", "2024-01-01 23:30:00")], "sha string, committer_date string"
    )
    for name in COMMIT_SCHEMA.fieldNames():
        if name not in text.columns:
            text = text.withColumn(name, F.lit(None).cast("string"))
    row = io.conform(text, COMMIT_SCHEMA).first()
    assert row.committer_date == dt.datetime(2024, 1, 1, 23, 30)


def test_table_sink_replaces_in_full(spark, tmp_path):
    target = str(tmp_path / "t")
    io.materialize_table(spark.range(5), target)
    stored = io.materialize_table(spark.range(3), target)
    assert stored.count() == 3


def test_scale_settings_follow_input_size():
    from commitlens.plans.settings import scale_settings

    small = scale_settings(10 * 1024 * 1024, 8)
    big = scale_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024 * 1024)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
