"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import pytest

from commitlens.plans import jobs
from commitlens.plans import reference_sql

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")
LAZY_JOBS = sorted(
    name
    for name in reference_sql.by_job()
    if callable(getattr(jobs, name, None))
    and name
    not in {
        "materialize_marts",
        "refresh_marts",
        "publish_model_views",
        "replicate_tables",
        "upsert_commit_batch",
        "upsert_repository_batch",
        "quarantine_commit_landing",
        "quarantine_repository_landing",
        "incremental_activity_refresh",
    }
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_daily_summary_reads_three_columns_and_aggregates_before_shuffle(spark, small_dir):
    df = jobs.repo_daily_commit_summary(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<repository_id:bigint,committer_email:string,committer_date:timestamp_ntz>" in (
        df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    )
    assert text.count("HashAggregate") >= 2


def test_joined_items_are_not_range_partitioned(spark, small_dir):
    for name in ("repo_items", "my_repo_items"):
        assert "rangepartitioning" not in plan(getattr(jobs, name)(spark, small_dir))


def test_upsert_limits_each_key_before_the_shuffle(spark, small_dir):
    text = plan(jobs.synced_commits(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_orphans_use_an_anti_join_and_partial_aggregation(spark, small_dir):
    text = plan(jobs.orphan_commit_repositories(spark, small_dir))
    assert "LeftAnti" in text
    assert text.count("HashAggregate") >= 2


def test_freshness_broadcasts_only_the_named_marks(spark, small_dir):
    text = plan(jobs.check_fresh_load(spark, small_dir))
    # The table markers meet the marks in a broadcast join, and the marks
    # scan is cut to the checked tables before it is broadcast.
    assert "BroadcastHashJoin [table_name" in text
    assert "PushedFilters: [In(table_name, [commit_landing,commits,repositories,repository_landing])" in text
    assert "partial_max(__mark" in text
