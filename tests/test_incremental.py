"""The stored activity fact after incremental refreshes equals a full rebuild."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commitlens.operators import models as m
from commitlens.operators.upsert import sync_upsert
from commitlens.sources import io
from commitlens.sources.schemas import (
    COMMIT_LANDING_SCHEMA,
    COMMIT_SCHEMA,
    REPOSITORY_LANDING_SCHEMA,
    REPOSITORY_SCHEMA,
)
from commitlens.streaming.activity import StoredActivity
from commitlens.streaming.pipeline import commit_mirror

ME = "me@example.com"
T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def repo(id_, name, marker=T0):
    return (id_, name, f"o/{name}", None, False, False, None, None, "main", None, 0, 0, 1, False, marker)


def commit(sha, repo_id, day, email="x@example.org", marker=T0):
    when = None if day is None else dt.datetime.fromisoformat(day)
    return (sha, repo_id, None, None, None, None, email, when, "m", marker)


def test_refresh_on_made_up_changes(spark, tmp_path):
    # Made-up mirrors: a repeated repository id, an orphan, a NULL day.
    repos = spark.createDataFrame([repo(1, "a"), repo(1, "a"), repo(2, "b")], REPOSITORY_SCHEMA)
    commits = spark.createDataFrame(
        [
            commit("s1", 1, "2024-01-01 10:00:00"),
            commit("s2", 1, "2024-01-01 11:00:00", ME),
            commit("s3", 7, "2024-01-02 09:00:00"),
            commit("s4", 2, None),
            commit("s5", 2, "2024-01-03 09:00:00"),
        ],
        COMMIT_SCHEMA,
    )
    # Made-up landings: a rename, the orphan's repository arriving, a commit
    # moved to another repository and day, a late commit, a stale replay.
    repo_batch = spark.createDataFrame(
        [repo(1, "a-v2", T1) + (1,), repo(7, "g", T1) + (2,)], REPOSITORY_LANDING_SCHEMA
    )
    commit_batch = spark.createDataFrame(
        [
            commit("s5", 1, "2024-01-05 09:00:00", marker=T1) + (1,),
            commit("s6", 2, "2010-06-01 00:00:00", ME, marker=T1) + (2,),
            commit("s1", 2, "2030-01-01 00:00:00", marker=dt.datetime(2024, 1, 1)) + (3,),
            commit(None, None, "2024-01-09 00:00:00", marker=T1) + (3,),
        ],
        COMMIT_LANDING_SCHEMA,
    )
    commits.write.parquet(str(tmp_path / "raw"))
    mirror = commit_mirror(spark, str(tmp_path / "mirror"), str(tmp_path / "raw"))
    fact = StoredActivity(spark, str(tmp_path / "fact"), ME)
    fact.refresh(mirror)
    assert bag(fact.read(repos)) == bag(m.daily_activity(repos, commits, ME))

    new_repos, new_commits = sync_upsert(repos, repo_batch, "id"), sync_upsert(commits, commit_batch, "sha")
    mirror.fold(commit_batch)
    assert fact.refresh(mirror) == 4  # one day each of three repositories, and a keyless commit's
    assert bag(fact.read(new_repos)) == bag(m.daily_activity(new_repos, new_commits, ME))

    # Nothing new landed: nothing changes.
    mirror.fold(commit_batch.limit(0))
    assert fact.refresh(mirror) == 0
    assert bag(fact.read(new_repos)) == bag(m.daily_activity(new_repos, new_commits, ME))


@pytest.fixture()
def small(spark, tmp_path):
    """A mirror of made-up commits, one a day, and its stored activity."""
    rows = [commit(f"s{i}", i % 3 + 1, f"2024-01-{i + 1:02} 10:00:00") for i in range(20)]
    spark.createDataFrame(rows, COMMIT_SCHEMA).write.parquet(str(tmp_path / "raw"))
    mirror = commit_mirror(spark, str(tmp_path / "mirror"), str(tmp_path / "raw"))
    fact = StoredActivity(spark, str(tmp_path / "fact"), ME, max_layers=3)
    fact.refresh(mirror)
    return mirror, fact


def moved(spark, sha, day, extract):
    row = commit(sha, 2, f"2025-01-{day:02} 10:00:00", ME, T1 + dt.timedelta(extract))
    return spark.createDataFrame([row + (extract,)], COMMIT_LANDING_SCHEMA)


def expected(mirror):
    return bag(m.repo_daily_commit_summary(m.stg_commit(mirror.read()), ME))


def test_layers_are_added_and_compacted(spark, small):
    mirror, fact = small
    for n in range(1, 7):
        before = set(fact._latest()["layers"])
        mirror.fold(moved(spark, f"s{n % 4}", n, n))
        assert fact.refresh(mirror) == 2  # the day that lost the commit and the one that got it
        layers = fact._latest()["layers"]
        assert before < set(layers) or len(layers) == 1
        assert bag(fact.summary()) == expected(mirror)


def test_an_interrupted_refresh_loses_nothing(spark, small, monkeypatch):
    mirror, fact = small
    before = bag(fact.summary())
    mirror.fold(moved(spark, "s1", 5, 1))

    def crash(_, rows):
        raise OSError("made-up crash while a layer is written")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(StoredActivity, "_write", crash)
        fact.refresh(mirror)
    assert bag(fact.summary()) == before
    mirror.fold(moved(spark, "s2", 6, 2))
    fact.refresh(mirror)
    assert bag(fact.summary()) == expected(mirror)


def test_refresh_on_given_tables(spark, small_dir, tmp_path):
    repos = io.source_repository(spark, f"{small_dir}/repositories.parquet")
    commits = io.source_commit(spark, f"{small_dir}/commits.parquet")
    repo_batch = io.source_repository_landing(spark, f"{small_dir}/repository_landing.parquet")
    commit_batch = io.source_commit_landing(spark, f"{small_dir}/commit_landing.parquet")
    mirror = commit_mirror(spark, str(tmp_path / "mirror"), f"{small_dir}/commits.parquet")
    fact = StoredActivity(spark, str(tmp_path / "fact"), ME)
    fact.refresh(mirror)
    mirror.fold(commit_batch)
    fact.refresh(mirror)
    new_repos, new_commits = sync_upsert(repos, repo_batch, "id"), sync_upsert(commits, commit_batch, "sha")
    found = fact.read(new_repos)
    assert bag(found) == bag(m.daily_activity(new_repos, new_commits, ME))
    assert found.filter(F.col("repository_id").isNull()).count() > 0
