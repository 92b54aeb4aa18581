"""Staging, intermediate and mart models of the commit star schema.

Each model is a pure ``DataFrame -> DataFrame`` function; calling one model
inside another builds a single logical plan that Catalyst prunes and
optimises as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions.expressions import (
    calendar_day,
    is_mine,
    message_or_default,
    to_timestamp_ntz,
)

ACTIVITY_COLUMNS = [
    "repository_id",
    "repo_name",
    "repo_full_name",
    "commit_date",
    "commit_count",
    "my_commit_count",
]


def stg_repository(repository: DataFrame) -> DataFrame:
    """Raw repository rows with analytic column names; values unchanged."""
    return repository.select(
        F.col("id").alias("repository_id"),
        F.col("name").alias("repo_name"),
        F.col("full_name").alias("repo_full_name"),
        F.col("description").alias("repo_description"),
        F.col("fork").alias("is_fork"),
        F.col("archived").alias("is_archived"),
        F.col("homepage").alias("homepage_url"),
        F.col("language").alias("primary_language"),
        "default_branch",
        "created_at",
        "watchers_count",
        "forks_count",
        F.col("owner_id").alias("owner_user_id"),
        F.col("private").alias("is_private"),
        "_fivetran_synced",
    )


def stg_commit(commit: DataFrame) -> DataFrame:
    """Raw commit rows with analytic column names; values unchanged."""
    return commit.select(
        F.col("sha").alias("commit_sha"),
        "repository_id",
        "author_name",
        "author_email",
        F.col("author_date").alias("authored_at"),
        "committer_name",
        "committer_email",
        F.col("committer_date").alias("committed_at"),
        F.col("message").alias("commit_message"),
        "_fivetran_synced",
    )


def commit_base(stg_commits: DataFrame, me: str) -> DataFrame:
    """One cleaned row per commit: zone-less time, message placeholder, ``is_mine``.

    Both the flag and the time follow the committer, not the author.
    """
    return stg_commits.select(
        "commit_sha",
        "repository_id",
        "committer_name",
        to_timestamp_ntz(F.col("committed_at")).alias("committed_at"),
        message_or_default(F.col("commit_message")).alias("commit_message"),
        is_mine(F.col("committer_email"), me).alias("is_mine"),
    )


def dim_repository(stg_repositories: DataFrame) -> DataFrame:
    """Nine-column repository dimension; forks, archived and private repos stay."""
    return stg_repositories.select(
        "repository_id",
        "repo_name",
        "repo_full_name",
        "created_at",
        "primary_language",
        "default_branch",
        "is_fork",
        "is_archived",
        "is_private",
    )


def fct_repo_daily_message(base: DataFrame) -> DataFrame:
    """Commit message fact: one row per commit, orphans included."""
    return base.select(
        "commit_sha", "repository_id", "committed_at", "committer_name", "commit_message"
    )


def repo_items(stg_repositories: DataFrame, stg_commits: DataFrame, me: str) -> DataFrame:
    """Commits inner-joined to their repository rows, with ``is_mine``.

    The raw message is kept (NULL stays NULL). The join is a plain equi-join
    on ``repository_id``: Spark shuffles both sides on the key or broadcasts
    the repository side when its measured size is under the broadcast limit.
    """
    repos = stg_repositories.select("repository_id", "repo_name", "repo_full_name", "created_at")
    commits = stg_commits.select(
        "repository_id",
        "commit_sha",
        "authored_at",
        "committed_at",
        "commit_message",
        is_mine(F.col("committer_email"), me).alias("is_mine"),
    )
    return repos.join(commits, "repository_id", "inner").select(
        "repository_id",
        "repo_name",
        "repo_full_name",
        "created_at",
        "commit_sha",
        "authored_at",
        "committed_at",
        "commit_message",
        "is_mine",
    )


def my_repo_items(items: DataFrame) -> DataFrame:
    """The joined commit rows that are mine, all columns kept."""
    return items.filter(F.col("is_mine"))


def repo_items_newest_first(items: DataFrame) -> DataFrame:
    """Joined rows ordered by repository creation time, newest first.

    NULL creation times sort last; repository id and sha break ties so the
    order is total up to identical rows.
    """
    return items.orderBy(
        F.col("created_at").desc_nulls_last(),
        F.col("repository_id").asc_nulls_last(),
        F.col("commit_sha").asc_nulls_last(),
    )


def repo_daily_commit_summary(stg_commits: DataFrame, me: str) -> DataFrame:
    """Commits and my commits per repository id and calendar day.

    NULL ids and NULL days form their own groups. The aggregate is partial
    before the shuffle, so a very active repository sends one row per day
    and map task, not one per commit.
    """
    daily = stg_commits.select(
        "repository_id",
        calendar_day(to_timestamp_ntz(F.col("committed_at"))).alias("commit_date"),
        is_mine(F.col("committer_email"), me).alias("is_mine"),
    )
    return daily.groupBy("repository_id", "commit_date").agg(
        F.count(F.lit(1)).alias("commit_count"),
        F.count_if(F.col("is_mine")).alias("my_commit_count"),
    )


def fct_repo_daily_activity(summary: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily summary left-joined to the dimension; the key comes from the dimension.

    A day of an unknown repository keeps a NULL ``repository_id``; an id the
    dimension holds k times yields k rows. Aggregation happens before the
    join, so two unknown repositories on one day stay two rows.
    """
    s = summary.alias("s")
    d = dim.select("repository_id", "repo_name", "repo_full_name").alias("d")
    return s.join(d, F.col("s.repository_id") == F.col("d.repository_id"), "left").select(
        F.col("d.repository_id").alias("repository_id"),
        F.col("d.repo_name").alias("repo_name"),
        F.col("d.repo_full_name").alias("repo_full_name"),
        F.col("s.commit_date").alias("commit_date"),
        F.col("s.commit_count").alias("commit_count"),
        F.col("s.my_commit_count").alias("my_commit_count"),
    )


def daily_owner_activity(summary: DataFrame, stg_repositories: DataFrame) -> DataFrame:
    """The daily activity rows with the owner of the matched repository row.

    Same rows as ``fct_repo_daily_activity`` (one per summary row and
    matching repository row, NULL-keyed when unknown), plus
    ``owner_user_id`` taken from that repository row.
    """
    s = summary.alias("s")
    d = stg_repositories.select("repository_id", "repo_full_name", "owner_user_id").alias("d")
    return s.join(d, F.col("s.repository_id") == F.col("d.repository_id"), "left").select(
        F.col("d.repository_id").alias("repository_id"),
        F.col("d.repo_full_name").alias("repo_full_name"),
        F.col("d.owner_user_id").alias("owner_user_id"),
        F.col("s.commit_date").alias("commit_date"),
        F.col("s.commit_count").alias("commit_count"),
        F.col("s.my_commit_count").alias("my_commit_count"),
    )


def daily_activity(repositories: DataFrame, commits: DataFrame, me: str) -> DataFrame:
    """The daily activity fact straight from raw repository and commit rows."""
    summary = repo_daily_commit_summary(stg_commit(commits), me)
    return fct_repo_daily_activity(summary, dim_repository(stg_repository(repositories)))
