"""Streaming folds of landed extracts: restart, resume and failure."""

from __future__ import annotations

import os
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from commitlens.operators.upsert import sync_upsert
from commitlens.sources import io
from commitlens.streaming.pipeline import commit_mirror, sync_mirror
from commitlens.streaming.sync import LoadFailedError


def land(df, folder, first=None, last=None):
    rows = df
    if first is not None:
        rows = rows.filter(F.col("extract_id") >= first)
    if last is not None:
        rows = rows.filter(F.col("extract_id") <= last)
    rows.write.mode("append").partitionBy("extract_id").parquet(folder)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    commits = io.source_commit(spark, f"{small_dir}/commits.parquet")
    landing = io.source_commit_landing(spark, f"{small_dir}/commit_landing.parquet")
    expected = bag(sync_upsert(commits, landing, "sha"))
    return commits, landing, expected


def test_available_now_equals_batch_upsert_and_rerun_adds_nothing(spark, small_dir, inputs, tmp_path):
    _, landing, expected = inputs
    folder = str(tmp_path / "landing")
    land(landing, folder)
    mirror = commit_mirror(spark, str(tmp_path / "mirror"), f"{small_dir}/commits.parquet")
    sync_mirror(folder, mirror, str(tmp_path / "ck"))
    first = mirror.version()
    assert bag(mirror.read()) == expected
    sync_mirror(folder, mirror, str(tmp_path / "ck"))
    assert mirror.version() == first
    assert bag(mirror.read()) == expected


def test_stopped_run_resumes_to_the_same_mirror(spark, small_dir, inputs, tmp_path):
    _, landing, expected = inputs
    folder = str(tmp_path / "landing")
    mirror = commit_mirror(spark, str(tmp_path / "mirror"), f"{small_dir}/commits.parquet")
    land(landing, folder, 1, 15)
    sync_mirror(folder, mirror, str(tmp_path / "ck"))
    partial, before = mirror.version(), bag(mirror.read())
    land(landing, folder, 16)
    sync_mirror(folder, mirror, str(tmp_path / "ck"), max_files_per_trigger=3)
    assert mirror.version().number > partial.number
    # The version read before the restart is still there, unchanged.
    assert bag(mirror.read(partial.number)) == before
    assert bag(mirror.read()) == expected


def test_one_extract_per_micro_batch_gives_the_same_mirror(spark, small_dir, inputs, tmp_path):
    _, landing, expected = inputs
    folder = str(tmp_path / "landing")
    land(landing, folder)
    mirror = commit_mirror(spark, str(tmp_path / "mirror"), f"{small_dir}/commits.parquet")
    sync_mirror(folder, mirror, str(tmp_path / "ck"), max_files_per_trigger=1)
    assert bag(mirror.read()) == expected


def test_failed_load_raises(spark, small_dir, tmp_path):
    # A made-up extract whose marker column holds text that is not a timestamp.
    bad = spark.createDataFrame(
        [("x", "not a time", 1)], "sha string, _fivetran_synced string, extract_id bigint"
    )
    folder = str(tmp_path / "landing")
    bad.write.parquet(folder)
    mirror = commit_mirror(spark, str(tmp_path / "mirror"), f"{small_dir}/commits.parquet")
    with pytest.raises(LoadFailedError):
        sync_mirror(folder, mirror, str(tmp_path / "ck"))
    assert mirror.version() is None


def newer_commit(commits, message):
    """One stored commit again, with a later load marker and another message."""
    row = commits.where("sha is not null").orderBy("sha").limit(1)
    return row.select(
        *[c for c in commits.columns if c not in ("message", "_fivetran_synced")],
        F.lit(message).alias("message"),
        F.lit("2031-01-01 00:00:00").cast("timestamp_ntz").alias("_fivetran_synced"),
    )


@pytest.fixture()
def load(spark, small_dir, tmp_path):
    """Fold what lies in a landing folder; returns how many rows have a message."""
    mirror = commit_mirror(spark, str(tmp_path / "mirror"), f"{small_dir}/commits.parquet")

    def run(checkpoint="checkpoint"):
        sync_mirror(str(tmp_path / "landing"), mirror, str(tmp_path / checkpoint))
        return lambda message: mirror.read().where(F.col("message") == message).count()

    return run


def test_an_old_file_is_folded(spark, small_dir, tmp_path, load):
    commits = spark.read.parquet(f"{small_dir}/commits.parquet")
    landing = str(tmp_path / "landing")
    newer_commit(commits, "first").write.parquet(f"{landing}/extract_id=1")
    assert load()("first") == 1
    later = newer_commit(commits, "second").withColumn("_fivetran_synced", F.lit("2032-01-01").cast("timestamp_ntz"))
    later.write.parquet(f"{landing}/extract_id=2")
    month_ago = time.time() - 30 * 86_400
    for file in Path(landing, "extract_id=2").glob("*.parquet"):
        os.utime(file, (month_ago, month_ago))
    assert load()("second") == 1


def test_a_new_checkpoint_loses_no_extract(spark, small_dir, tmp_path, load):
    commits = spark.read.parquet(f"{small_dir}/commits.parquet")
    newer_commit(commits, "first").write.parquet(str(tmp_path / "landing" / "extract_id=1"))
    load()
    later = newer_commit(commits, "second").withColumn("_fivetran_synced", F.lit("2032-01-01").cast("timestamp_ntz"))
    later.write.parquet(str(tmp_path / "landing" / "extract_id=2"))
    assert load("another-checkpoint")("second") == 1


def test_an_extract_without_a_column_raises(spark, small_dir, tmp_path, load):
    commits = spark.read.parquet(f"{small_dir}/commits.parquet")
    newer_commit(commits, "x").drop("message").write.parquet(str(tmp_path / "landing" / "extract_id=1"))
    with pytest.raises(LoadFailedError, match="message"):
        load()


def test_one_incomplete_file_of_an_extract_raises(spark, small_dir, tmp_path, load):
    commits = spark.read.parquet(f"{small_dir}/commits.parquet")
    extract = str(tmp_path / "landing" / "extract_id=1")
    newer_commit(commits, "whole").write.parquet(extract)
    newer_commit(commits, "x").drop("message").write.mode("append").parquet(extract)
    with pytest.raises(LoadFailedError, match="message"):
        load()


def test_a_later_extract_wins_though_folded_first(spark, small_dir, tmp_path, load):
    commits = spark.read.parquet(f"{small_dir}/commits.parquet")
    newer_commit(commits, "seventh").write.parquet(str(tmp_path / "landing" / "extract_id=7"))
    assert load()("seventh") == 1
    newer_commit(commits, "fifth").write.parquet(str(tmp_path / "landing" / "extract_id=5"))
    count = load("another-checkpoint")
    assert (count("seventh"), count("fifth")) == (1, 0)
