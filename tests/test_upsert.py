"""Laws of the keyed upsert on made-up batches and on the odd tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commitlens.operators.upsert import current_state, sync_upsert
from commitlens.sources import io

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)
T2 = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def mirror(spark):
    # A made-up mirror and batch of commit rows.
    return spark.createDataFrame(
        [("a", "old", T1), ("b", "keep", T1), (None, "keyless", T0), (None, "keyless", T0)],
        "sha string, message string, _fivetran_synced timestamp_ntz",
    )


@pytest.fixture(scope="module")
def batch(spark):
    return spark.createDataFrame(
        [
            ("a", "amended", T2, 2),
            ("b", "stale", T0, 3),
            ("c", "new-1", T1, 1),
            ("c", "new-2", T1, 4),
            ("b", "tie", T1, 1),
            (None, "keyless", T0, 2),
            (None, "other", T0, 2),
        ],
        "sha string, message string, _fivetran_synced timestamp_ntz, extract_id bigint",
    )


def rows(df):
    return Counter((r.sha, r.message) for r in df.collect())


def test_newest_marker_wins_and_ties_go_to_the_batch(mirror, batch):
    out = sync_upsert(mirror, batch, "sha")
    assert out.columns == mirror.columns
    assert rows(out) == Counter(
        {("a", "amended"): 1, ("b", "tie"): 1, ("c", "new-2"): 1, (None, "keyless"): 1, (None, "other"): 1}
    )


def test_replaying_a_batch_changes_nothing(mirror, batch):
    once = sync_upsert(mirror, batch, "sha")
    twice = sync_upsert(once, batch, "sha")
    assert rows(once) == rows(twice)


def test_stale_replay_never_wins(spark, mirror):
    stale = spark.createDataFrame(
        [("b", "stale", T0, 9)],
        "sha string, message string, _fivetran_synced timestamp_ntz, extract_id bigint",
    )
    out = {r.sha: r.message for r in sync_upsert(mirror, stale, "sha").collect() if r.sha}
    assert out["b"] == "keep"


def test_keys_compare_exactly(spark):
    # Made-up keys differing only in case and a trailing space.
    mirror = spark.createDataFrame([("A", 1, T0)], "sha string, v int, _fivetran_synced timestamp_ntz")
    batch = spark.createDataFrame(
        [("a", 2, T1, 1), ("A ", 3, T1, 1)],
        "sha string, v int, _fivetran_synced timestamp_ntz, extract_id bigint",
    )
    assert sorted(r.sha for r in sync_upsert(mirror, batch, "sha").collect()) == ["A", "A ", "a"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "mirror_name,landing_name,key,reader,landing_reader",
    [
        ("commits", "commit_landing", "sha", io.source_commit, io.source_commit_landing),
        ("repositories", "repository_landing", "id", io.source_repository, io.source_repository_landing),
    ],
)
def test_upsert_laws_on_given_tables(
    spark, data_root, folder, mirror_name, landing_name, key, reader, landing_reader
):
    base = os.path.join(data_root, folder)
    current = reader(spark, f"{base}/{mirror_name}.parquet")
    landing = landing_reader(spark, f"{base}/{landing_name}.parquet")
    out = sync_upsert(current, landing, key).cache()
    keyed = out.filter(F.col(key).isNotNull())
    # One row per key, and as many keys as distinct keys in both inputs.
    distinct_keys = current.select(key).unionByName(landing.select(key)).filter(F.col(key).isNotNull()).distinct()
    assert keyed.count() == keyed.select(key).distinct().count() == distinct_keys.count()
    # Every kept row carries the newest marker of its key.
    newest = (
        current.select(key, "_fivetran_synced")
        .unionByName(landing.select(key, "_fivetran_synced"))
        .groupBy(key)
        .agg(F.max("_fivetran_synced").alias("m"))
    )
    assert keyed.join(newest, key).filter(F.col("m") != F.col("_fivetran_synced")).count() == 0
    # Keyless rows: each distinct one exactly once.
    keyless = out.filter(F.col(key).isNull())
    assert keyless.count() == keyless.distinct().count()
    # Folding the same batch again changes nothing.
    again = sync_upsert(out, landing, key)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, out.collect()))
    out.unpersist()


def test_current_state_one_row_per_key(spark, small_dir):
    repos = io.source_repository(spark, f"{small_dir}/repositories.parquet")
    current = current_state(repos, "id")
    keyed = current.filter(F.col("id").isNotNull())
    assert keyed.count() == repos.filter(F.col("id").isNotNull()).select("id").distinct().count()


def test_ties_go_to_the_greatest_row(spark):
    # Made-up rows of one extract with equal markers; NULL is lowest.
    schema = "sha string, message string, n int, _fivetran_synced timestamp_ntz"
    empty = spark.createDataFrame([], schema)
    tied = spark.createDataFrame([("a", None, 9, T1), ("a", "b", None, T1), ("a", "b", 3, T1), ("a", "B", 5, T1)], schema)
    assert [tuple(r) for r in sync_upsert(empty, tied, "sha").collect()] == [("a", "b", 3, T1)]
