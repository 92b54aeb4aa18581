"""Results stay whole when one repository holds a third of all commits."""

from __future__ import annotations

from pyspark.sql import functions as F

from commitlens.operators import metrics as mt
from commitlens.operators import models as m
from commitlens.operators.upsert import sync_upsert
from commitlens.sources import io

ME = "me@example.com"


def test_hot_repository_counts_are_exact(spark, small_dir):
    repos = io.source_repository(spark, f"{small_dir}/repositories.parquet")
    commits = io.source_commit(spark, f"{small_dir}/commits.parquet")
    hot = repos.filter(F.col("id").isNotNull()).agg(F.min("id")).first()[0]
    # Reassign a third of the commits to one repository, made up for the test.
    skewed = commits.withColumn(
        "repository_id",
        F.when(F.pmod(F.xxhash64("sha", "message"), F.lit(3)) == 0, F.lit(hot)).otherwise(
            F.col("repository_id")
        ),
    ).cache()
    activity = m.daily_activity(repos, skewed, ME)
    k = repos.filter(F.col("id") == hot).count()
    hot_rows = skewed.filter(F.col("repository_id") == hot).count()
    assert hot_rows * 3 >= skewed.count() * 0.25
    got = activity.filter(F.col("repository_id") == hot).agg(F.sum("commit_count")).first()[0]
    assert got == hot_rows * k
    totals = mt.repository_commit_totals(activity).filter(F.col("repository_id") == hot).collect()
    assert sum(r.commit_count for r in totals) == hot_rows * k
    items = m.repo_items(m.stg_repository(repos), m.stg_commit(skewed), ME)
    assert items.filter(F.col("repository_id") == hot).count() == hot_rows * k
    orphans = mt.orphan_commit_repositories(skewed, repos).agg(F.sum("commit_count")).first()[0]
    brute = skewed.join(
        repos.select(F.col("id").alias("repository_id")).filter(F.col("repository_id").isNotNull()),
        "repository_id",
        "left_anti",
    ).filter(F.col("repository_id").isNotNull()).count()
    assert (orphans or 0) == brute
    skewed.unpersist()


def test_one_key_delivered_many_times(spark, small_dir):
    commits = io.source_commit(spark, f"{small_dir}/commits.parquet")
    one = commits.filter(F.col("sha").isNotNull()).limit(1).collect()[0]
    # The same commit delivered 5,000 times across extracts, made up for the test.
    repeats = spark.range(5000).select(
        *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(one, commits.schema.fields)],
        (F.col("id") % 30 + 1).alias("extract_id"),
    )
    out = sync_upsert(commits, repeats, "sha")
    assert out.filter(F.col("sha") == one.sha).count() == 1
    assert out.filter(F.col("sha").isNotNull()).count() == commits.filter(
        F.col("sha").isNotNull()).select("sha").distinct().count()
