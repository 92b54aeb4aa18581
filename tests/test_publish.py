"""Readers of the published marts never see a failed or half-finished run."""

from __future__ import annotations

import datetime as dt

import pytest

from commitlens.operators import quality as q
from commitlens.plans import marts, publish
from commitlens.sources.schemas import COMMIT_SCHEMA, REPOSITORY_SCHEMA

ME, DAY, T0 = "me@example.com", dt.date(2025, 3, 3), dt.datetime(2025, 1, 1)


def repo(id_):
    return (id_, f"r{id_}", f"o/r{id_}", None, False, False, None, None, "main", None, 0, 0, 1, False, T0)


def commit(sha, repository, day="2024-01-01"):
    return (sha, repository, None, None, None, None, ME, day and dt.datetime.fromisoformat(day), "m", T0)


@pytest.fixture()
def tables(spark):
    # Made-up mirrors with one row for each reason to set it aside.
    repos = spark.createDataFrame([repo(1), repo(2), repo(None)], REPOSITORY_SCHEMA)
    rows = [commit("a", 1), commit("b", 2, None), commit("c", 1, "2025-03-03"), commit("d", 2, "2005-04-01")]
    rows += [commit(None, 1), commit("e", None), commit("f", 9), commit("g", 1, "2025-03-04"), commit("h", 1, "2005-03-31")]
    return repos, spark.createDataFrame(rows, COMMIT_SCHEMA)


def test_rows_are_kept_or_set_aside_with_their_reason(spark, tables, tmp_path):
    found = publish.publish_checked_marts(*tables, str(tmp_path), ME, DAY)
    assert sorted(r["commit_sha"] for r in found["fct_repo_daily_message"].collect()) == ["a", "b", "c", "d"]
    assert found["fct_repo_daily_activity"].where("repository_id is null").count() == 0
    folder = next((tmp_path / "runs").iterdir())
    reasons = {r["sha"]: r["reason"] for r in spark.read.parquet(f"{folder}/quarantine_commits").collect()}
    assert reasons == {
        None: "null_sha", "e": "null_repository_id", "f": "unknown_repository", "g": "invalid_date", "h": "invalid_date"
    }
    assert [r["reason"] for r in spark.read.parquet(f"{folder}/quarantine_repositories").collect()] == ["null_id"]


@pytest.mark.parametrize("fault", ["a failed check", "a crash"])
def test_a_run_that_fails_leaves_the_published_marts(spark, tables, tmp_path, monkeypatch, fault):
    repos, commits = tables
    assert publish.published(spark, str(tmp_path)) is None
    publish.publish_checked_marts(repos, commits, str(tmp_path), ME, DAY)
    before = sorted(map(tuple, publish.published(spark, str(tmp_path))["fct_repo_daily_message"].collect()))
    more = commits.union(spark.createDataFrame([commit("new", 2)], COMMIT_SCHEMA))
    if fault == "a crash":
        def crash(*_):
            raise OSError("made-up crash while the marts are checked")

        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(marts, "check_stored_marts", crash)
            publish.publish_checked_marts(repos, more, str(tmp_path), ME, DAY)
    else:
        # A made-up mirror that breaks its promise of one row per sha.
        with pytest.raises(marts.ChecksFailedError, match="commit_sha_unique"):
            publish.publish_checked_marts(repos, more.union(more.where("sha = 'new'")), str(tmp_path), ME, DAY)
    assert sorted(map(tuple, publish.published(spark, str(tmp_path))["fct_repo_daily_message"].collect())) == before
    found = publish.publish_checked_marts(repos, more, str(tmp_path), ME, DAY)
    assert found["fct_repo_daily_message"].count() == len(before) + 1


def test_dates_are_judged_by_today_unless_a_day_is_given(spark):
    today = spark.sql("select current_date() as d").first()["d"]
    days = spark.createDataFrame([(today,), (today + dt.timedelta(1),), (None,)], "commit_date date")
    assert [r["commit_date"] for r in q.check_commit_date_valid(days).collect()] == [today + dt.timedelta(1)]
