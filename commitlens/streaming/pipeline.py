"""Streaming loads of both mirrors, and the activity fact kept current by them.

Both landing folders are read as file streams with ``availableNow`` triggers:
repository extracts first, then commit extracts. After each micro-batch of
commits, the stored activity takes in what changed in the mirror. It remembers
the mirror version that it has seen, so a restart adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commitlens.sources.schemas import (
    COMMIT_KEY,
    COMMIT_LANDING_SCHEMA,
    COMMIT_SCHEMA,
    REPOSITORY_KEY,
    REPOSITORY_LANDING_SCHEMA,
    REPOSITORY_SCHEMA,
)
from commitlens.streaming.activity import StoredActivity
from commitlens.streaming.mirror import Mirror, Version
from commitlens.streaming.sync import fold_landing


def repository_mirror(spark: SparkSession, root: str, initial: str | None = None, **options) -> Mirror:
    """The mirror of the repository table; ``options`` are those of ``Mirror``."""
    return Mirror(spark, root, REPOSITORY_SCHEMA, REPOSITORY_KEY, initial, **options)


def commit_mirror(spark: SparkSession, root: str, initial: str | None = None, **options) -> Mirror:
    """The mirror of the commit table; ``options`` are those of ``Mirror``."""
    return Mirror(spark, root, COMMIT_SCHEMA, COMMIT_KEY, initial, **options)


def sync_mirror(
    landing: str,
    mirror: Mirror,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    on_version: Callable[[Version], None] | None = None,
) -> Mirror:
    """Fold landed repository or commit extracts into their mirror."""
    schema = REPOSITORY_LANDING_SCHEMA if mirror.key == REPOSITORY_KEY else COMMIT_LANDING_SCHEMA
    return fold_landing(landing, schema, mirror, checkpoint, max_files_per_trigger, on_version)


def stream_activity(
    repository_landing: str,
    commit_landing: str,
    repositories: Mirror,
    commits: Mirror,
    fact: StoredActivity,
    state_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold both landing streams into the mirrors and keep ``fact`` current.

    ``state_root`` holds the two stream checkpoints; it must stay the same
    across runs for restarts to resume.
    """
    root = f"{state_root.rstrip('/')}/checkpoints"
    sync_mirror(repository_landing, repositories, f"{root}/repositories", max_files_per_trigger)
    sync_mirror(commit_landing, commits, f"{root}/commits", max_files_per_trigger, lambda _: fact.refresh(commits))
    # Also where no extract landed, or the last run broke off before its refresh.
    fact.refresh(commits)
    return fact.read(repositories.read())
