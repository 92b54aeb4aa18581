"""Building, storing, publishing and checking the marts."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from commitlens.operators import models as m
from commitlens.operators.quality import CHECK_REPORT_COLUMNS, run_checks
from commitlens.sources.io import materialize_table

_log = logging.getLogger(__name__)

MART_NAMES = ("dim_repository", "fct_repo_daily_activity", "fct_repo_daily_message")

_REPORT_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("severity", StringType()),
        StructField("failures", LongType()),
        StructField("status", StringType()),
    ]
)


class ChecksFailedError(RuntimeError):
    """An error-severity data check failed on the stored marts."""

    def __init__(self, failed: list[str], report: DataFrame) -> None:
        super().__init__(f"data checks failed: {', '.join(failed)}")
        self.failed = failed
        self.report = report


def build_marts(repositories: DataFrame, commits: DataFrame, me: str) -> dict[str, DataFrame]:
    """The three marts as plans over the raw repository and commit rows."""
    stg_repo = m.stg_repository(repositories)
    stg_com = m.stg_commit(commits)
    dim = m.dim_repository(stg_repo)
    summary = m.repo_daily_commit_summary(stg_com, me)
    return {
        "dim_repository": dim,
        "fct_repo_daily_activity": m.fct_repo_daily_activity(summary, dim),
        "fct_repo_daily_message": m.fct_repo_daily_message(m.commit_base(stg_com, me)),
    }


def store_marts(marts: dict[str, DataFrame], target_root: str) -> dict[str, DataFrame]:
    """Store each mart under ``target_root/<name>``, replacing it in full."""
    root = target_root.rstrip("/")
    return {name: materialize_table(df, f"{root}/{name}") for name, df in marts.items()}


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One ``(name, row_count)`` row per table, counted where each is stored."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def materialize_marts(
    repositories: DataFrame, commits: DataFrame, target_root: str, me: str
) -> DataFrame:
    """Store the three marts and report the rows read back from storage."""
    stored = store_marts(build_marts(repositories, commits, me), target_root)
    return row_counts(stored)


@dataclass
class RefreshResult:
    """Stored marts and the check report on them."""

    marts: dict[str, DataFrame]
    report: DataFrame
    failed: list[str]


def check_stored_marts(
    repositories: DataFrame,
    commits: DataFrame,
    stored: dict[str, DataFrame],
    as_of: dt.date | None,
) -> tuple[DataFrame, list[str]]:
    """Run the ten checks against the stored marts; the report is collected once.

    The report has one row per check, so bringing it to the driver is
    bounded; the failing rows themselves stay distributed.
    """
    report = run_checks(
        repositories,
        commits,
        stored["fct_repo_daily_activity"],
        stored["dim_repository"],
        as_of,
    )
    rows = report.select(*CHECK_REPORT_COLUMNS).collect()
    spark = repositories.sparkSession
    collected = spark.createDataFrame([tuple(r) for r in rows], _REPORT_SCHEMA)
    failed = [r["check_name"] for r in rows if r["status"] == "fail"]
    return collected, failed


def refresh_marts(
    repositories: DataFrame,
    commits: DataFrame,
    target_root: str,
    me: str,
    as_of: dt.date | None = None,
    raise_on_failure: bool = True,
) -> RefreshResult:
    """Rebuild and store the three marts, then check what was stored.

    Each run replaces the marts in full. The checks read the marts back from
    storage, so they see what a reader of the marts sees. With
    ``raise_on_failure`` a failing error-severity check raises
    :class:`ChecksFailedError` after the report is built.
    """
    stored = store_marts(build_marts(repositories, commits, me), target_root)
    report, failed = check_stored_marts(repositories, commits, stored, as_of)
    if failed:
        if raise_on_failure:
            raise ChecksFailedError(failed, report)
        _log.warning("data checks failed on %s: %s", target_root, ", ".join(failed))
    return RefreshResult(stored, report, failed)
