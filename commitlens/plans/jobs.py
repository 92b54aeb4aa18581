"""Runnable jobs over a folder of raw tables.

Every job takes a Spark session and the folder holding the raw tables as
Parquet (``repositories``, ``commits``, ``repository_landing``,
``commit_landing``, ``load_marks``) and returns a DataFrame. The reports are
for the owner identified by ``OWNER_EMAIL``; checks judge dates against
``CHECK_AS_OF``. Jobs that store tables write under the session's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from commitlens.functions import expressions as fx
from commitlens.operators import history
from commitlens.operators import metrics as mt
from commitlens.operators import models as m
from commitlens.operators import quality as q
from commitlens.operators.upsert import current_state, sync_upsert
from commitlens.plans import marts as mk
from commitlens.plans.publish import publish_checked_marts
from commitlens.plans.workspace import new_run_dir
from commitlens.sources import io
from commitlens.sources.jdbc import replicate_tables as copy_over_jdbc
from commitlens.sources.schemas import COMMIT_KEY, COMMIT_SCHEMA, EXTRACT_ID, REPOSITORY_KEY
from commitlens.streaming.activity import StoredActivity
from commitlens.streaming.pipeline import commit_mirror

# Identity pattern of the owner whose commits the reports single out.
OWNER_EMAIL = "me@example.com"
# Owner pattern of the dashboard: a whole team.
TEAM_PATTERN = "%@example.org"
# Day standing in for "today" when checking commit dates.
CHECK_AS_OF = dt.date(2025, 3, 3)
# Pattern used to show the wildcard match on committer emails.
EMAIL_DOMAIN_PATTERN = "%@example.___"
# Primary language of the repositories chosen for the selection reports.
SELECTED_LANGUAGE = "Rust"


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.source_repository(spark, _path(data_dir, "repositories"))


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.source_commit(spark, _path(data_dir, "commits"))


def repository_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.source_repository_landing(spark, _path(data_dir, "repository_landing"))


def commit_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.source_commit_landing(spark, _path(data_dir, "commit_landing"))


def load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.source_load_marks(spark, _path(data_dir, "load_marks"))


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.daily_activity(repositories(spark, data_dir), commits(spark, data_dir), OWNER_EMAIL)


def synced_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync_upsert(
        repositories(spark, data_dir), repository_landing(spark, data_dir), REPOSITORY_KEY
    )


def synced_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync_upsert(commits(spark, data_dir), commit_landing(spark, data_dir), COMMIT_KEY)


def synced_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.daily_activity(
        synced_repositories(spark, data_dir), synced_commits(spark, data_dir), OWNER_EMAIL
    )


def rust_repository_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    repos = repositories(spark, data_dir)
    return repos.filter(F.col("language") == SELECTED_LANGUAGE).select(
        F.col("id").alias("repository_id")
    )


# Scans and staging -------------------------------------------------------


def source_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    return repositories(spark, data_dir)


def source_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    return commits(spark, data_dir)


def stg_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.stg_repository(repositories(spark, data_dir))


def stg_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.stg_commit(commits(spark, data_dir))


def commit_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.commit_base(m.stg_commit(commits(spark, data_dir)), OWNER_EMAIL)


def dim_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.dim_repository(m.stg_repository(repositories(spark, data_dir)))


def dim_repository_current(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_state(repositories(spark, data_dir), REPOSITORY_KEY)
    return m.dim_repository(m.stg_repository(current))


def fct_repo_daily_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.fct_repo_daily_message(commit_base(spark, data_dir))


def repo_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.repo_items(
        m.stg_repository(repositories(spark, data_dir)),
        m.stg_commit(commits(spark, data_dir)),
        OWNER_EMAIL,
    )


def my_repo_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.my_repo_items(repo_items(spark, data_dir))


def repo_items_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.repo_items_newest_first(repo_items(spark, data_dir))


def repo_daily_commit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.repo_daily_commit_summary(m.stg_commit(commits(spark, data_dir)), OWNER_EMAIL)


def fct_repo_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity(spark, data_dir)


def current_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state(repositories(spark, data_dir), REPOSITORY_KEY)


def current_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state(commits(spark, data_dir), COMMIT_KEY)


# Scalar functions over commit rows --------------------------------------


def is_mine(spark: SparkSession, data_dir: str) -> DataFrame:
    c = commits(spark, data_dir)
    return c.select("sha", "committer_email", fx.is_mine(F.col("committer_email"), OWNER_EMAIL).alias("is_mine"))


def fn_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    c = commits(spark, data_dir)
    return c.select("sha", "committer_email", fx.trim_spaces(F.col("committer_email")).alias("trimmed_email"))


def fn_ilike(spark: SparkSession, data_dir: str) -> DataFrame:
    c = commits(spark, data_dir)
    matches = fx.like_ascii_ci(F.col("committer_email"), EMAIL_DOMAIN_PATTERN)
    return c.select("sha", "committer_email", matches.alias("matches"))


def fn_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    c = commits(spark, data_dir)
    return c.select("sha", "message", fx.message_or_default(F.col("message")).alias("message_or_default"))


def fn_timestamp_ntz(spark: SparkSession, data_dir: str) -> DataFrame:
    c = commits(spark, data_dir)
    return c.select("sha", fx.to_timestamp_ntz(F.col("committer_date")).alias("committed_at"))


def fn_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    c = commits(spark, data_dir)
    day = fx.calendar_day(fx.to_timestamp_ntz(F.col("committer_date")))
    return c.select("sha", "committer_date", day.alias("commit_date"))


def fn_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.predicate_flags(activity(spark, data_dir), CHECK_AS_OF)


# Report metrics ---------------------------------------------------------


def select_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.select_repositories(activity(spark, data_dir), rust_repository_ids(spark, data_dir))


def weekly_commit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.weekly_commit_comparison(activity(spark, data_dir))


def weekly_commit_comparison_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.weekly_commit_comparison(activity(spark, data_dir), by_repo=True)


def weekly_commit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.weekly_commit_share(activity(spark, data_dir))


def weekly_commit_share_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.weekly_commit_share(activity(spark, data_dir), by_repo=True)


def weekly_share_selected_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.weekly_commit_share(activity(spark, data_dir), rust_repository_ids(spark, data_dir))


def repository_commit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.repository_commit_totals(activity(spark, data_dir))


def my_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.my_repositories(mt.repository_commit_totals(activity(spark, data_dir)))


def daily_commit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.daily_commit_totals(activity(spark, data_dir))


def weekly_share_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = m.repo_daily_commit_summary(m.stg_commit(commits(spark, data_dir)), OWNER_EMAIL)
    owner_days = m.daily_owner_activity(summary, m.stg_repository(repositories(spark, data_dir)))
    return mt.weekly_share_by_owner(owner_days)


def my_email_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.owner_email_spellings(commits(spark, data_dir), OWNER_EMAIL)


def orphan_commit_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.orphan_commit_repositories(commits(spark, data_dir), repositories(spark, data_dir))


# Data checks ------------------------------------------------------------


def check_repository_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_not_null(repositories(spark, data_dir), "id")


def check_repository_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_unique(repositories(spark, data_dir), "id")


def check_commit_sha_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_not_null(commits(spark, data_dir), "sha")


def check_commit_sha_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_unique(commits(spark, data_dir), "sha")


def check_commit_repository_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_not_null(commits(spark, data_dir), "repository_id")


def check_commit_repository_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_relationships(
        commits(spark, data_dir), "repository_id", repositories(spark, data_dir), "id"
    )


def check_activity_repository_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_not_null(activity(spark, data_dir), "repository_id")


def check_activity_repository_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_relationships(
        activity(spark, data_dir), "repository_id", dim_repository(spark, data_dir), "repository_id"
    )


def check_activity_has_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_activity_has_repository(activity(spark, data_dir))


def check_commit_date_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_commit_date_valid(activity(spark, data_dir), CHECK_AS_OF)


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    repos = repositories(spark, data_dir)
    return q.run_checks(
        repos,
        commits(spark, data_dir),
        activity(spark, data_dir),
        m.dim_repository(m.stg_repository(repos)),
        CHECK_AS_OF,
    )


def _four_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "repositories": repositories(spark, data_dir),
        "commits": commits(spark, data_dir),
        "repository_landing": repository_landing(spark, data_dir),
        "commit_landing": commit_landing(spark, data_dir),
    }


def check_fresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_fresh_load(_four_tables(spark, data_dir), load_marks(spark, data_dir))


# After folding landed extracts in ---------------------------------------


def upsert_commit_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{new_run_dir(spark, 'upsert_commit_batch')}/commits"
    return io.materialize_table(synced_commits(spark, data_dir), target)


def upsert_repository_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{new_run_dir(spark, 'upsert_repository_batch')}/repositories"
    return io.materialize_table(synced_repositories(spark, data_dir), target)


def activity_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return synced_activity(spark, data_dir)


def weekly_share_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.weekly_commit_share(synced_activity(spark, data_dir))


def freshness_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    marks = load_marks(spark, data_dir).filter(
        F.col("table_name").isin("repositories", "commits")
    )
    tables = {
        "repositories": synced_repositories(spark, data_dir),
        "commits": synced_commits(spark, data_dir),
    }
    return q.check_fresh_load(tables, marks)


def checks_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    # The ten checks read each mirror several times: store the folds once.
    run = new_run_dir(spark, "checks_after_sync")
    repos = io.materialize_table(synced_repositories(spark, data_dir), f"{run}/repositories")
    coms = io.materialize_table(synced_commits(spark, data_dir), f"{run}/commits")
    return q.run_checks(
        repos,
        coms,
        m.daily_activity(repos, coms, OWNER_EMAIL),
        m.dim_repository(m.stg_repository(repos)),
        CHECK_AS_OF,
    )


def late_commit_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    old = m.repo_daily_commit_summary(m.stg_commit(commits(spark, data_dir)), OWNER_EMAIL)
    new = m.repo_daily_commit_summary(m.stg_commit(synced_commits(spark, data_dir)), OWNER_EMAIL)
    return mt.summary_changes(old, new)


# Landing validation and reports -----------------------------------------


def quarantine_commit_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "quarantine_commit_landing")
    known = repositories(spark, data_dir).select(F.col("id").alias("repository_id")).unionByName(
        repository_landing(spark, data_dir).select(F.col("id").alias("repository_id"))
    )
    classified = q.classify_commit_landing(commit_landing(spark, data_dir), known)
    staged = io.materialize_table(classified, f"{run}/classified")
    rejected = io.materialize_table(
        staged.filter(F.col("reason").isNotNull()), f"{run}/quarantine"
    )
    accepted = staged.filter(F.col("reason").isNull()).drop("reason")
    io.materialize_table(sync_upsert(commits(spark, data_dir), accepted, COMMIT_KEY), f"{run}/commits")
    return rejected


def quarantine_repository_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "quarantine_repository_landing")
    classified = q.classify_repository_landing(repository_landing(spark, data_dir))
    staged = io.materialize_table(classified, f"{run}/classified")
    rejected = io.materialize_table(
        staged.filter(F.col("reason").isNotNull()), f"{run}/quarantine"
    )
    accepted = staged.filter(F.col("reason").isNull()).drop("reason")
    io.materialize_table(
        sync_upsert(repositories(spark, data_dir), accepted, REPOSITORY_KEY), f"{run}/repositories"
    )
    return rejected.select(
        "id", "name", "full_name", "description", "fork", "archived", "private", "homepage",
        "language", "default_branch", "created_at", "watchers_count", "forks_count", "owner_id",
        "_fivetran_synced", "extract_id", "reason",
    )


def landing_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    repos = q.landing_load_report(
        "repositories", repositories(spark, data_dir), repository_landing(spark, data_dir), REPOSITORY_KEY
    )
    coms = q.landing_load_report(
        "commits", commits(spark, data_dir), commit_landing(spark, data_dir), COMMIT_KEY
    )
    return repos.unionByName(coms)


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    repos = q.extract_quality_report(
        "repository_landing", repository_landing(spark, data_dir), REPOSITORY_KEY
    )
    coms = q.extract_quality_report(
        "commit_landing", commit_landing(spark, data_dir), COMMIT_KEY, repository_col="repository_id"
    )
    return repos.unionByName(coms)


# Stored marts and views ---------------------------------------------------


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    target = new_run_dir(spark, "materialize_marts")
    return mk.materialize_marts(
        repositories(spark, data_dir), commits(spark, data_dir), target, OWNER_EMAIL
    )


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    target = new_run_dir(spark, "refresh_marts")
    result = mk.refresh_marts(
        repositories(spark, data_dir),
        commits(spark, data_dir),
        target,
        OWNER_EMAIL,
        CHECK_AS_OF,
        raise_on_failure=False,
    )
    return result.report


def publish_model_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six model views over the raw tables registered by name."""
    from commitlens.plans import views
    from commitlens.sources.schemas import COMMIT_SCHEMA, REPOSITORY_SCHEMA

    views.publish_source(
        spark, "raw_repositories", _path(data_dir, "repositories"), REPOSITORY_SCHEMA.fieldNames()
    )
    views.publish_source(spark, "raw_commits", _path(data_dir, "commits"), COMMIT_SCHEMA.fieldNames())
    return views.publish_model_views(spark, "raw_repositories", "raw_commits", OWNER_EMAIL)


def replicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the five raw tables into a private in-memory Derby database."""
    url = f"jdbc:derby:memory:commitlens_{uuid.uuid4().hex};create=true"
    tables = {
        "repositories": repositories(spark, data_dir),
        "commits": commits(spark, data_dir),
        "repository_landing": repository_landing(spark, data_dir),
        "commit_landing": commit_landing(spark, data_dir),
        "load_marks": load_marks(spark, data_dir),
    }
    return copy_over_jdbc(spark, tables, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def incremental_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the activity of the raw mirrors, fold all landed extracts in, then
    add what the fold changed to the stored activity."""
    run = new_run_dir(spark, "incremental_activity_refresh")
    mirror = commit_mirror(spark, f"{run}/commits", _path(data_dir, "commits"))
    fact = StoredActivity(spark, f"{run}/activity", OWNER_EMAIL)
    fact.refresh(mirror)
    mirror.fold(commit_landing(spark, data_dir))
    fact.refresh(mirror)
    repos = io.materialize_table(synced_repositories(spark, data_dir), f"{run}/repositories")
    return fact.read(repos)


def versioned_commit_mirror(spark: SparkSession, data_dir: str, keep: int = 5) -> DataFrame:
    """Fold the landed commit extracts in, each making a version of the mirror,
    and return what each version changed.

    The last ``keep`` versions stay readable.
    """
    run = new_run_dir(spark, "versioned_commit_mirror")
    mirror = commit_mirror(spark, f"{run}/commits", _path(data_dir, "commits"), keep=keep)
    landing = commit_landing(spark, data_dir)
    mirror.fold(landing.limit(0))
    made = mirror.fold_each(landing)
    if not made:
        return spark.createDataFrame([], StructType([EXTRACT_ID, StructField("change", StringType()), *COMMIT_SCHEMA]))
    extracts = spark.createDataFrame([(v.number, extract) for extract, v in made.items()], "version bigint, extract_id bigint")
    changes = mirror.changes(*made.values()).join(F.broadcast(extracts), "version")
    return changes.select("extract_id", "change", *COMMIT_SCHEMA.names)


def publish_checked_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the landed extracts in, set aside rows that would fail a check, and
    publish the marts of the others; returns the published activity."""
    run = new_run_dir(spark, "publish_checked_activity")
    repos = io.materialize_table(synced_repositories(spark, data_dir), f"{run}/repositories")
    coms = io.materialize_table(synced_commits(spark, data_dir), f"{run}/commits")
    return publish_checked_marts(repos, coms, f"{run}/marts", OWNER_EMAIL)["fct_repo_daily_activity"]


def dashboard_refresh(spark: SparkSession, data_dir: str, me: str = TEAM_PATTERN) -> DataFrame:
    """Store the activity of the owner ``me`` and answer the weekly charts from it."""
    fact = m.daily_activity(repositories(spark, data_dir), commits(spark, data_dir), me)
    return mt.weekly_dashboard(io.materialize_table(fact, f"{new_run_dir(spark, 'dashboard_refresh')}/activity"))


def committer_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every committer's weekly commits and share of all commits."""
    return mt.committer_weekly_share(repositories(spark, data_dir), commits(spark, data_dir))


def repository_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renames, archiving and visibility changes of every repository."""
    return history.repository_history(repositories(spark, data_dir), repository_landing(spark, data_dir))


def load_freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """On which days a load brought each mirror something new."""
    return history.load_freshness_history({
        "repositories": (repositories(spark, data_dir), repository_landing(spark, data_dir)),
        "commits": (commits(spark, data_dir), commit_landing(spark, data_dir)),
    })


def fn_current_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each commit's day lies after today."""
    day = fx.calendar_day(F.col("committer_date"))
    return commits(spark, data_dir).select("sha", day.alias("commit_date"), (day > F.current_date()).alias("after_today"))
