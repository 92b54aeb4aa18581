"""Stored marts, the check report on them, and the daily run's failure path."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commitlens.plans import marts as mk
from commitlens.plans.daily import daily_refresh
from commitlens.sources import io
from commitlens.streaming.pipeline import commit_mirror, repository_mirror
from commitlens.streaming.sync import LoadFailedError

ME = "me@example.com"
AS_OF = dt.date(2025, 3, 3)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return (
        io.source_repository(spark, f"{small_dir}/repositories.parquet"),
        io.source_commit(spark, f"{small_dir}/commits.parquet"),
    )


def test_refresh_stores_marts_and_checks_them(spark, raw, tmp_path):
    repos, commits = raw
    target = str(tmp_path / "marts")
    first = mk.refresh_marts(repos, commits, target, ME, AS_OF, raise_on_failure=False)
    built = mk.build_marts(repos, commits, ME)
    for name in mk.MART_NAMES:
        stored = spark.read.parquet(os.path.join(target, name))
        assert stored.columns == built[name].columns
        assert bag(stored) == bag(built[name])
    second = mk.refresh_marts(repos, commits, target, ME, AS_OF, raise_on_failure=False)
    assert bag(first.report) == bag(second.report)
    for name in mk.MART_NAMES:
        assert spark.read.parquet(os.path.join(target, name)).count() == built[name].count()
    assert "commit_repository_exists" in first.failed


def test_refresh_raises_on_failed_error_checks(raw, tmp_path):
    repos, commits = raw
    with pytest.raises(mk.ChecksFailedError) as caught:
        mk.refresh_marts(repos, commits, str(tmp_path / "marts"), ME, AS_OF)
    assert "activity_repository_exists" not in caught.value.failed


def test_materialize_counts_what_was_stored(raw, tmp_path):
    repos, commits = raw
    counts = dict(map(tuple, mk.materialize_marts(repos, commits, str(tmp_path / "m"), ME).collect()))
    again = dict(map(tuple, mk.materialize_marts(repos, commits, str(tmp_path / "m"), ME).collect()))
    assert counts == again
    assert counts["fct_repo_daily_message"] == commits.count()
    assert counts["dim_repository"] == repos.count()


def test_failed_load_stops_before_the_marts(spark, small_dir, tmp_path):
    # A made-up repository extract whose id column holds text that is not a number.
    bad = spark.createDataFrame([("not-a-number", 1)], "id string, extract_id bigint")
    bad = bad.withColumn("_fivetran_synced", F.lit(None).cast("timestamp_ntz"))
    landing = str(tmp_path / "landing_repos")
    bad.write.parquet(landing)
    commit_landing = str(tmp_path / "landing_commits")
    spark.read.parquet(f"{small_dir}/commit_landing.parquet").write.parquet(commit_landing)
    marts_root = str(tmp_path / "marts")
    with pytest.raises(LoadFailedError):
        daily_refresh(
            landing,
            commit_landing,
            repository_mirror(spark, str(tmp_path / "mr"), f"{small_dir}/repositories.parquet"),
            commit_mirror(spark, str(tmp_path / "mc"), f"{small_dir}/commits.parquet"),
            io.source_load_marks(spark, f"{small_dir}/load_marks.parquet"),
            str(tmp_path / "state"),
            marts_root,
            ME,
            AS_OF,
        )
    assert not os.path.exists(marts_root)
