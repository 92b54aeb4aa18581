"""A hand-made repository and commit table with worked expected results.

All rows are made up for the tests. The owner is me@example.com and the
checks' reference day is 2024-02-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from commitlens.sources.schemas import COMMIT_SCHEMA, REPOSITORY_SCHEMA

ME = "me@example.com"
AS_OF = dt.date(2024, 2, 1)


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def repo(id_, name, full_name, created):
    return (id_, name, full_name, None, None, None, None, None, None, ts(created),
            None, None, None, None, ts("2024-02-01 00:00:00"))


REPOS = [
    repo(1, "alpha", "acme/alpha", "2020-01-01 00:00:00"),
    repo(2, "beta", "acme/beta", "2022-06-01 00:00:00"),
    repo(3, "alpha", "other/alpha", None),
    repo(4, "idle", "acme/idle", "2023-01-01 00:00:00"),
]


def commit(sha, repo_id, email, date, message, author_email=None):
    return (sha, repo_id, None, author_email, None, None, email, ts(date), message,
            ts("2024-02-01 00:00:00"))


COMMITS = [
    commit("c01", 1, "me@example.com", "2024-01-01 00:00:00", "m"),
    commit("c02", 1, "  ME@Example.COM ", "2024-01-01 23:59:59", None),
    commit("c03", 1, "dev@example.org", "2024-01-01 12:00:00", "", author_email=ME),
    commit("c04", 1, None, "2024-01-07 10:00:00", "m"),
    commit("c05", 2, "\tme@example.com", "2024-01-08 09:00:00", "m"),
    commit("c06", 3, "me@example.com", "2024-01-08 10:00:00", "m"),
    commit("c07", 98, "me@example.com", "2024-01-02 08:00:00", "m"),
    commit("c08", 99, "dev@example.org", "2024-01-02 09:00:00", "m"),
    commit("c09", None, "dev@example.org", "2024-01-02 10:00:00", "m"),
    commit("c10", 2, "me@example.com", None, "m"),
    commit("c11", 2, "dev@example.org", "2005-03-31 23:59:59", "m"),
    commit("c12", 2, "dev@example.org", "2005-04-01 00:00:00", "m"),
    commit("c13", 2, "dev@example.org", "2024-02-01 23:59:59", "m"),
    commit("c14", 2, "dev@example.org", "2024-02-02 00:00:00", "m"),
]


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


EXPECTED_ACTIVITY = [
    (1, "alpha", "acme/alpha", d("2024-01-01"), 3, 2),
    (1, "alpha", "acme/alpha", d("2024-01-07"), 1, 0),
    (2, "beta", "acme/beta", None, 1, 1),
    (2, "beta", "acme/beta", d("2005-03-31"), 1, 0),
    (2, "beta", "acme/beta", d("2005-04-01"), 1, 0),
    (2, "beta", "acme/beta", d("2024-01-08"), 1, 0),
    (2, "beta", "acme/beta", d("2024-02-01"), 1, 0),
    (2, "beta", "acme/beta", d("2024-02-02"), 1, 0),
    (3, "alpha", "other/alpha", d("2024-01-08"), 1, 1),
    (None, None, None, d("2024-01-02"), 1, 1),
    (None, None, None, d("2024-01-02"), 1, 0),
    (None, None, None, d("2024-01-02"), 1, 0),
]

EXPECTED_WEEKLY_SHARE = [
    (None, 1, 1, 100.0),
    (d("2005-03-28"), 2, 0, 0.0),
    (d("2024-01-01"), 7, 3, 300.0 / 7),
    (d("2024-01-08"), 2, 1, 50.0),
    (d("2024-01-29"), 2, 0, 0.0),
]

MINE = {"c01", "c02", "c06", "c07", "c10"}

CHECK_FAILURES = {
    "repository_id_not_null": 0,
    "repository_id_unique": 0,
    "commit_sha_not_null": 0,
    "commit_sha_unique": 0,
    "commit_repository_not_null": 1,
    "commit_repository_exists": 2,
    "activity_repository_not_null": 3,
    "activity_repository_exists": 0,
    "activity_has_repository": 3,
    "activity_commit_date_valid": 2,
}


def tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return (
        spark.createDataFrame(REPOS, REPOSITORY_SCHEMA),
        spark.createDataFrame(COMMITS, COMMIT_SCHEMA),
    )
