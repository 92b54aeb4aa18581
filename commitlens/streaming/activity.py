"""A stored daily activity summary, kept current in layers.

The summary holds commits per repository id and day. What a load changes is the
difference between two versions of the commit mirror, counted over the parts in
which they differ. Each refresh appends that difference as a layer; the summary
is the sum of its layers. So no stored file is ever rewritten, and a refresh that
breaks off leaves the summary as it was. After ``MAX_LAYERS`` refreshes the
layers are added up into one.

Repositories' names are joined when the fact is read: a rename reaches every day
without touching any.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.operators import models as m
from commitlens.streaming.mirror import Mirror

#: A summary of more layers than this is compacted.
MAX_LAYERS = 20
_SUMMARY = "repository_id bigint, commit_date date, commit_count bigint, my_commit_count bigint"
_LOG = "refresh bigint, mirror_version bigint, layers array<string>"


class StoredActivity:
    """The daily activity of the owner ``me``, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, me: str, max_layers: int = MAX_LAYERS) -> None:
        self.spark, self.root, self.me, self.max_layers = spark, root.rstrip("/"), me, max_layers

    def _latest(self):
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.root}/refreshes")
        except AnalysisException:
            return None
        return log.orderBy(F.desc("refresh")).first()

    def _sum(self, layers: list[str]) -> DataFrame:
        rows = self.spark.read.schema(_SUMMARY).parquet(*layers)
        return self._net(rows)

    @staticmethod
    def _net(rows: DataFrame) -> DataFrame:
        counts = [F.sum(c).alias(c) for c in ("commit_count", "my_commit_count")]
        return rows.groupBy("repository_id", "commit_date").agg(*counts)

    def refresh(self, commits: Mirror) -> int:
        """Take in what changed in the mirror since the last refresh.

        Returns the number of repository-days that changed, 0 if none did. The
        first refresh counts all commits.
        """
        latest, version = self._latest(), commits.version()
        seen = None if latest is None or latest["mirror_version"] < 0 else commits.version(latest["mirror_version"])
        summary = lambda rows: m.repo_daily_commit_summary(m.stg_commit(rows), self.me)
        if latest is None:
            delta, layers = summary(commits.rows(version)), []
        elif version == seen:
            return 0
        else:
            before, after = commits.differing(seen, version)
            gone = summary(before).withColumns({c: -F.col(c) for c in ("commit_count", "my_commit_count")})
            delta, layers = self._net(summary(after).unionByName(gone)).where("commit_count != 0 or my_commit_count != 0"), latest["layers"]
        added = self._write(delta)
        changed = self.spark.read.schema(_SUMMARY).parquet(added).count()
        layers = [*layers, added]
        if len(layers) > self.max_layers:
            layers = [self._write(self._sum(layers).where("commit_count != 0"))]
        entry = (0 if latest is None else latest["refresh"] + 1, -1 if version is None else version.number, layers)
        self.spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/refreshes")
        return changed

    def _write(self, rows: DataFrame) -> str:
        path = f"{self.root}/layers/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return path

    def summary(self) -> DataFrame:
        """Commits and own commits per repository id and day."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"no activity is stored under {self.root}")
        return self._sum(latest["layers"]).where("commit_count != 0")

    def read(self, repositories: DataFrame) -> DataFrame:
        """The daily activity fact, with the names that repositories have now."""
        return m.fct_repo_daily_activity(self.summary(), m.dim_repository(m.stg_repository(repositories)))
