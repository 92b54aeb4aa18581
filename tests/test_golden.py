"""Worked results on the hand-made tables of ``golden``."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from commitlens.operators import metrics as mt
from commitlens.operators import models as m
from commitlens.operators import quality as q
from tests import golden as g


@pytest.fixture(scope="module")
def raw(spark):
    return g.tables(spark)


@pytest.fixture(scope="module")
def activity(raw):
    repos, commits = raw
    return m.daily_activity(repos, commits, g.ME)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_daily_activity_keeps_orphans_apart(activity):
    assert activity.columns == m.ACTIVITY_COLUMNS
    assert bag(activity) == Counter(g.EXPECTED_ACTIVITY)


def test_summary_keys_come_from_commits(raw):
    _, commits = raw
    summary = m.repo_daily_commit_summary(m.stg_commit(commits), g.ME)
    orphan_ids = {r.repository_id for r in summary.filter(F.col("commit_date") == "2024-01-02").collect()}
    assert orphan_ids == {98, 99, None}


def test_is_mine_follows_trimmed_committer_email(raw):
    _, commits = raw
    base = m.commit_base(m.stg_commit(commits), g.ME)
    flags = {r.commit_sha: r.is_mine for r in base.collect()}
    assert {sha for sha, mine in flags.items() if mine} == g.MINE
    assert all(v is not None for v in flags.values())


def test_commit_base_message_default_is_narrow(raw):
    _, commits = raw
    base = {r.commit_sha: r for r in m.commit_base(m.stg_commit(commits), g.ME).collect()}
    assert len(base) == 14
    assert base["c02"].commit_message == "(no message)"
    assert base["c03"].commit_message == ""
    message_fact = m.fct_repo_daily_message(m.commit_base(m.stg_commit(commits), g.ME))
    assert message_fact.count() == 14


def test_repo_items_inner_join_keeps_raw_message(raw):
    repos, commits = raw
    items = m.repo_items(m.stg_repository(repos), m.stg_commit(commits), g.ME)
    rows = {r.commit_sha: r for r in items.collect()}
    assert len(rows) == 11
    assert not {"c07", "c08", "c09"} & set(rows)
    assert rows["c02"].commit_message is None
    mine = {r.commit_sha for r in m.my_repo_items(items).collect()}
    assert mine == {"c01", "c02", "c06", "c10"}


def test_newest_first_order(raw):
    repos, commits = raw
    items = m.repo_items(m.stg_repository(repos), m.stg_commit(commits), g.ME)
    order = [r.repository_id for r in m.repo_items_newest_first(items).collect()]
    assert order == [2] * 6 + [1] * 4 + [3]


def test_weekly_share_sums_before_dividing(activity):
    share = mt.weekly_commit_share(activity)
    got = {r.week_start: (r.commit_count, r.my_commit_count, r.my_share_pct) for r in share.collect()}
    want = {w: (c, mc, s) for w, c, mc, s in g.EXPECTED_WEEKLY_SHARE}
    assert got.keys() == want.keys()
    for week, (c, mc, s) in want.items():
        assert got[week][:2] == (c, mc)
        assert got[week][2] == pytest.approx(s)


def test_weekly_share_with_selection(activity):
    rows = mt.weekly_commit_share(activity, [1]).collect()
    assert [(str(r.week_start), r.commit_count, r.my_commit_count, r.my_share_pct) for r in rows] == [
        ("2024-01-01", 4, 2, 50.0)
    ]


def test_weekly_comparison_sums_match_daily(activity):
    weekly = mt.weekly_commit_comparison(activity).agg(F.sum("commit_count")).first()[0]
    daily = activity.agg(F.sum("commit_count")).first()[0]
    assert weekly == daily == 14


def test_run_checks_counts(raw, activity):
    repos, commits = raw
    dim = m.dim_repository(m.stg_repository(repos))
    report = {r.check_name: r for r in q.run_checks(repos, commits, activity, dim, g.AS_OF).collect()}
    assert {k: v.failures for k, v in report.items()} == g.CHECK_FAILURES
    assert report["activity_repository_exists"].severity == "warn"
    assert report["repository_id_unique"].status == "pass"
    assert report["commit_repository_exists"].status == "fail"


def test_checks_fail_on_dirty_keys(spark, raw):
    repos, commits = raw
    dirty_repos = repos.unionByName(repos.filter("id = 1")).unionByName(repos.filter("id = 1"))
    dirty_repos = dirty_repos.unionByName(repos.filter("id = 2").withColumn("id", F.lit(None).cast("bigint")))
    dirty_repos = dirty_repos.unionByName(repos.filter("id = 3").withColumn("id", F.lit(None).cast("bigint")))
    assert q.check_not_null(dirty_repos, "id").count() == 2
    unique = q.check_unique(dirty_repos, "id").collect()
    assert [(r.id, r.n_records) for r in unique] == [(1, 3)]


def test_drifted_dimension_warns(raw, activity):
    repos, commits = raw
    dim = m.dim_repository(m.stg_repository(repos)).filter("repository_id <> 3")
    report = {r.check_name: r for r in q.run_checks(repos, commits, activity, dim, g.AS_OF).collect()}
    assert report["activity_repository_exists"].failures == 1
    assert report["activity_repository_exists"].status == "warn"


def test_commit_date_bounds_pass(activity):
    bad = q.check_commit_date_valid(activity, g.AS_OF).collect()
    assert sorted(str(r.commit_date) for r in bad) == ["2005-03-31", "2024-02-02"]


def test_predicate_flags_three_valued(activity):
    rows = q.predicate_flags(activity, g.AS_OF).filter(F.col("commit_date").isNull()).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.before_floor, r.after_as_of, r.out_of_range, r.id_missing) == (None, None, None, False)
