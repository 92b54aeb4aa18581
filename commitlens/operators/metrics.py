"""Report metrics over the daily activity fact: selections, weekly and
per-repository totals, and my share of all commits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions.expressions import calendar_day, fold_ascii, is_mine, trim_spaces, week_start


def select_repositories(
    activity: DataFrame, repos: DataFrame | Iterable[int] | None = None
) -> DataFrame:
    """Narrow the activity fact to chosen repository ids.

    ``repos`` is ``None`` (keep every row), an iterable of ids, or a DataFrame
    with a ``repository_id`` column (a left semi join, so repeated ids never
    multiply activity rows and the selection may be as large as the
    repository table). NULL ids never match.
    """
    if repos is None:
        return activity
    if isinstance(repos, DataFrame):
        chosen = repos.select("repository_id").filter(F.col("repository_id").isNotNull())
        return activity.join(chosen, "repository_id", "left_semi").select(activity.columns)
    ids = [int(i) for i in repos]
    return activity.filter(F.col("repository_id").isin(ids))


def _share(mine: str, total: str) -> F.Column:
    # 100.0 is a double literal, multiplied before dividing; try_divide gives
    # NULL rather than raising on a zero total.
    return F.try_divide(F.lit(100.0) * F.col(mine), F.col(total))


def weekly_commit_comparison(
    activity: DataFrame,
    repos: DataFrame | Iterable[int] | None = None,
    by_repo: bool = False,
) -> DataFrame:
    """All commits against mine per Monday-started week.

    Weeks without rows have no row; a NULL day forms a NULL week. With
    ``by_repo`` the groups are (repository_id, repo_full_name, week_start).
    """
    rows = select_repositories(activity, repos)
    keys = ["repository_id", "repo_full_name"] if by_repo else []
    weekly = rows.select(
        *keys,
        week_start(F.col("commit_date")).alias("week_start"),
        "commit_count",
        "my_commit_count",
    )
    return weekly.groupBy(*keys, "week_start").agg(
        F.sum("commit_count").cast("bigint").alias("commit_count"),
        F.sum("my_commit_count").cast("bigint").alias("my_commit_count"),
    )


def weekly_commit_share(
    activity: DataFrame,
    repos: DataFrame | Iterable[int] | None = None,
    by_repo: bool = False,
) -> DataFrame:
    """Weekly comparison plus ``my_share_pct``, the ratio of weekly sums.

    The share is computed from summed counts, never by averaging daily ratios.
    """
    weekly = weekly_commit_comparison(activity, repos, by_repo)
    return weekly.withColumn("my_share_pct", _share("my_commit_count", "commit_count"))


def weekly_dashboard(activity: DataFrame) -> DataFrame:
    """Both weekly charts in one table: ``level`` is ``all`` for the weeks over all
    repositories and ``repository`` for those of each."""
    columns = ["repository_id", "repo_full_name", "week_start", "commit_count", "my_commit_count", "my_share_pct"]
    nothing = {"repository_id": F.lit(None).cast("bigint"), "repo_full_name": F.lit(None).cast("string")}
    overall = weekly_commit_share(activity).withColumns(nothing).select(F.lit("all").alias("level"), *columns)
    return overall.unionByName(weekly_commit_share(activity, by_repo=True).select(F.lit("repository").alias("level"), *columns))


def committer_weekly_share(repositories: DataFrame, commits: DataFrame) -> DataFrame:
    """Every committer's commits and share per week.

    Committers are told apart by their address without outer spaces and ASCII
    case. As in the activity fact, a commit counts once for each row of its
    repository, and once if there is none.
    """
    weekly = commits.groupBy(
        "repository_id",
        week_start(calendar_day(F.col("committer_date"))).alias("week_start"),
        fold_ascii(trim_spaces(F.col("committer_email"))).alias("committer"),
    ).agg(F.count("*").alias("n"))
    copies = repositories.where("id is not null").groupBy(F.col("id").alias("repository_id")).agg(F.count("*").alias("copies"))
    counted = weekly.join(copies, "repository_id", "left").withColumn("n", F.col("n") * F.coalesce("copies", F.lit(1)))
    own = counted.groupBy("week_start", "committer").agg(F.sum("n").alias("committer_commit_count"))
    total = own.groupBy(F.col("week_start").alias("week")).agg(F.sum("committer_commit_count").alias("commit_count"))
    return own.join(total, F.col("week_start").eqNullSafe(F.col("week"))).select(
        "week_start", "committer", "committer_commit_count", "commit_count",
        _share("committer_commit_count", "commit_count").alias("share_pct"),
    )


def repository_commit_totals(activity: DataFrame) -> DataFrame:
    """All-time commits, my commits and active days per repository."""
    return activity.groupBy("repository_id", "repo_full_name").agg(
        F.sum("commit_count").cast("bigint").alias("commit_count"),
        F.sum("my_commit_count").cast("bigint").alias("my_commit_count"),
        F.count("commit_date").alias("active_days"),
        F.min("commit_date").alias("first_commit_date"),
        F.max("commit_date").alias("last_commit_date"),
    )


def my_repositories(totals: DataFrame) -> DataFrame:
    """Repositories where I have commits, with my share of their commits."""
    return totals.filter(F.col("my_commit_count") > 0).select(
        "repository_id",
        "repo_full_name",
        "commit_count",
        "my_commit_count",
        _share("my_commit_count", "commit_count").alias("my_share_pct"),
    )


def daily_commit_totals(activity: DataFrame) -> DataFrame:
    """All commits against mine per day, with the number of active repositories."""
    return activity.groupBy("commit_date").agg(
        F.sum("commit_count").cast("bigint").alias("commit_count"),
        F.sum("my_commit_count").cast("bigint").alias("my_commit_count"),
        F.count_distinct("repository_id").alias("repositories"),
    )


def orphan_commit_repositories(commits: DataFrame, repositories: DataFrame) -> DataFrame:
    """Repository ids commits point at that the repository table lacks.

    Commits are aggregated per id first (partial aggregation before the
    shuffle), so the anti join sees one row per referenced id and a hot
    repository cannot skew it.
    """
    per_id = (
        commits.filter(F.col("repository_id").isNotNull())
        .groupBy("repository_id")
        .agg(
            F.count(F.lit(1)).alias("commit_count"),
            F.min("committer_date").alias("first_committed_at"),
            F.max("committer_date").alias("last_committed_at"),
        )
    )
    known = repositories.select(F.col("id").alias("repository_id")).filter(
        F.col("repository_id").isNotNull()
    )
    return per_id.join(known, "repository_id", "left_anti")


def summary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Repository-days whose counts differ between two daily summaries.

    Both sides are stacked and summed per (repository_id, commit_date), which
    treats NULL keys as equal and counts a missing side as 0, without an
    outer join on nullable keys.
    """
    zero = F.lit(0).cast("bigint")
    stacked = old.select(
        "repository_id",
        "commit_date",
        F.col("commit_count").alias("old_commit_count"),
        zero.alias("new_commit_count"),
        F.col("my_commit_count").alias("old_my_commit_count"),
        zero.alias("new_my_commit_count"),
    ).unionByName(
        new.select(
            "repository_id",
            "commit_date",
            zero.alias("old_commit_count"),
            F.col("commit_count").alias("new_commit_count"),
            zero.alias("old_my_commit_count"),
            F.col("my_commit_count").alias("new_my_commit_count"),
        )
    )
    counts = ["old_commit_count", "new_commit_count", "old_my_commit_count", "new_my_commit_count"]
    summed = stacked.groupBy("repository_id", "commit_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts]
    )
    return summed.filter(
        (F.col("old_commit_count") != F.col("new_commit_count"))
        | (F.col("old_my_commit_count") != F.col("new_my_commit_count"))
    )


def owner_email_spellings(commits: DataFrame, address: str, me: str | None = None) -> DataFrame:
    """Every raw spelling of the owner's address, and whether it counts as mine.

    A spelling is a distinct committer email that equals ``address`` once
    surrounding spaces, tabs, carriage returns and newlines are stripped and
    ASCII case is folded. ``is_mine`` applies the owner rule (``me``,
    default ``address``) to it, so spellings that fall outside the rule,
    such as a leading tab, show up with ``is_mine`` false. Aggregated per
    spelling before the shuffle.
    """
    stripped = F.regexp_replace(F.col("committer_email"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    spelled = commits.filter(fold_ascii(stripped) == F.lit(address.lower()))
    return (
        spelled.groupBy("committer_email")
        .agg(
            F.count(F.lit(1)).alias("commit_count"),
            F.min("committer_date").alias("first_committed_at"),
            F.max("committer_date").alias("last_committed_at"),
        )
        .select(
            "committer_email",
            is_mine(F.col("committer_email"), me or address).alias("is_mine"),
            "commit_count",
            "first_committed_at",
            "last_committed_at",
        )
    )


def weekly_share_by_owner(owner_activity: DataFrame) -> DataFrame:
    """My weekly share of commits per repository owner.

    Groups ``daily_owner_activity`` rows by owner and Monday-started week;
    unknown repositories form the NULL owner. Counts are sums of the daily
    values and the share is their ratio.
    """
    weekly = owner_activity.select(
        "owner_user_id",
        week_start(F.col("commit_date")).alias("week_start"),
        "repository_id",
        "commit_count",
        "my_commit_count",
    )
    return weekly.groupBy("owner_user_id", "week_start").agg(
        F.count_distinct("repository_id").alias("repositories"),
        F.sum("commit_count").cast("bigint").alias("commit_count"),
        F.sum("my_commit_count").cast("bigint").alias("my_commit_count"),
    ).withColumn("my_share_pct", _share("my_commit_count", "commit_count"))
