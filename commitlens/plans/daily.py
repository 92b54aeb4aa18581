"""The scheduled daily run: load, report freshness, rebuild and check the marts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.operators.quality import check_fresh_load
from commitlens.plans.marts import RefreshResult, refresh_marts
from commitlens.sources.io import materialize_table
from commitlens.streaming.mirror import Mirror
from commitlens.streaming.pipeline import sync_mirror


@dataclass
class DailyRun:
    freshness: DataFrame
    refresh: RefreshResult


def daily_refresh(
    repository_landing: str,
    commit_landing: str,
    repositories: Mirror,
    commits: Mirror,
    load_marks: DataFrame,
    state_root: str,
    marts_root: str,
    me: str,
    as_of: dt.date | None = None,
    raise_on_failure: bool = True,
) -> DailyRun:
    """Fold landed extracts into both mirrors, report freshness, rebuild the marts.

    A failed load raises before the marts are touched. Freshness compares
    each synced mirror's newest marker with the previous run's mark and is
    stored under ``state_root/freshness``; it reports and never gates.
    """
    root = state_root.rstrip("/")
    sync_mirror(repository_landing, repositories, f"{root}/checkpoints/repositories")
    sync_mirror(commit_landing, commits, f"{root}/checkpoints/commits")
    repos, coms = repositories.read(), commits.read()
    marks = load_marks.filter(F.col("table_name").isin("repositories", "commits"))
    freshness = materialize_table(
        check_fresh_load({"repositories": repos, "commits": coms}, marks).coalesce(1),
        f"{root}/freshness",
    )
    result = refresh_marts(repos, coms, marts_root, me, as_of, raise_on_failure)
    return DailyRun(freshness, result)
