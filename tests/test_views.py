"""Published views equal the DataFrame models and follow their inputs."""

from __future__ import annotations

from collections import Counter

from commitlens.operators import models as m
from commitlens.plans import views
from commitlens.sources import io
from commitlens.sources.schemas import COMMIT_SCHEMA, REPOSITORY_SCHEMA

ME = "me@example.com"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_views_equal_models_and_follow_replaced_inputs(spark, small_dir, tmp_path):
    commits_path = str(tmp_path / "commits")
    spark.read.parquet(f"{small_dir}/commits.parquet").write.parquet(commits_path)
    views.publish_source(spark, "t_repositories", f"{small_dir}/repositories.parquet",
                         REPOSITORY_SCHEMA.fieldNames())
    views.publish_source(spark, "t_commits", commits_path, COMMIT_SCHEMA.fieldNames())
    counts = dict(map(tuple, views.publish_model_views(spark, "t_repositories", "t_commits", ME).collect()))

    repos = io.source_repository(spark, f"{small_dir}/repositories.parquet")
    commits = io.source_commit(spark, commits_path)
    stg_r, stg_c = m.stg_repository(repos), m.stg_commit(commits)
    items = m.repo_items(stg_r, stg_c, ME)
    models = {
        "stg_repository": stg_r,
        "stg_commit": stg_c,
        "commit_base": m.commit_base(stg_c, ME),
        "repo_items": items,
        "my_repo_items": m.my_repo_items(items),
        "repo_daily_commit_summary": m.repo_daily_commit_summary(stg_c, ME),
    }
    for name, df in models.items():
        view = spark.table(name)
        assert view.columns == df.columns, name
        assert bag(view) == bag(df), name
        assert counts[name] == df.count()

    # Replace the commit input: the views follow without being published again.
    spark.read.parquet(f"{small_dir}/commits.parquet").limit(10).write.mode("overwrite").parquet(commits_path)
    assert spark.table("stg_commit").count() == 10
    assert spark.table("repo_daily_commit_summary").agg({"commit_count": "sum"}).first()[0] == 10


def test_is_mine_sql_escapes_the_pattern(spark):
    # Made-up addresses holding a backslash and a quote.
    df = spark.createDataFrame([("a\\b'c@x",), ("A_B'C@X",)], "committer_email string")
    df.createOrReplaceTempView("t_emails")
    got = [r[0] for r in spark.sql(
        f"SELECT {views.is_mine_sql('committer_email', 'a' + chr(92) + 'b' + chr(39) + 'c@x')} FROM t_emails"
    ).collect()]
    assert got == [True, False]
