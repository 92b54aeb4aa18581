"""Marts that readers only ever see whole and checked.

Rows that would fail a data check are set aside with their reason. The marts are
built from the others, in a folder of their own, and checked there. Only if no
check of severity ``error`` fails, one row in a small log makes them the published
ones, all three at once. A failed check or a crash leaves readers what they had.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.operators import quality as q
from commitlens.plans import marts
from commitlens.sources.io import materialize_table

_LOG = "published_at timestamp, folder string"


def published(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The marts that are published under ``root``; None before the first time."""
    try:
        log = spark.read.schema(_LOG).parquet(f"{root}/published")
    except AnalysisException:
        return None
    latest = log.orderBy(F.desc("published_at"), F.desc("folder")).first()
    return latest and {name: spark.read.parquet(f"{latest['folder']}/{name}") for name in marts.MART_NAMES}


def publish_checked_marts(
    repositories: DataFrame, commits: DataFrame, root: str, me: str, as_of: dt.date | None = None
) -> dict[str, DataFrame]:
    """Build, check and publish the marts of two synced mirrors.

    Rows set aside are stored with their ``reason`` in ``quarantine_repositories``
    and ``quarantine_commits`` beside the marts. ``as_of`` is the day that no
    commit may follow, by default the one on which the job starts. Raises
    ``ChecksFailedError``, without publishing, if a check fails all the same.
    """
    spark = repositories.sparkSession
    day = as_of or spark.sql("select current_date()").first()[0]
    folder = f"{root}/runs/{uuid.uuid4().hex}"
    repos = materialize_table(q.classify_repository_landing(repositories), f"{folder}/classified_repositories")
    judged = q.classify_commits(commits, repos.select(F.col("id").alias("repository_id")), day)
    coms = materialize_table(judged, f"{folder}/classified_commits")
    kept = []
    for name, rows in (("repositories", repos), ("commits", coms)):
        materialize_table(rows.where("reason is not null"), f"{folder}/quarantine_{name}")
        kept.append(rows.where("reason is null").drop("reason"))
    marts.refresh_marts(*kept, folder, me, day)
    entry = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(folder).alias("folder"))
    entry.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return published(spark, root)
