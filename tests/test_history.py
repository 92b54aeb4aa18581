"""Periods of repositories, freshness run by run, and the dashboard's source."""

from __future__ import annotations

import datetime as dt

from commitlens.operators import history
from commitlens.plans import jobs
from commitlens.sources.schemas import REPOSITORY_LANDING_SCHEMA, REPOSITORY_SCHEMA

DAYS = [dt.datetime(2025, 1, day) for day in range(1, 10)]


def repo(id_, name, marker, archived=False, stars=0):
    return (id_, name, f"o/{name}", None, False, archived, None, None, "main", None, stars, 0, 1, False, marker)


def test_periods_follow_the_markers_and_merge_like_versions(spark):
    # Made-up versions: star counts are no attribute; one extract brings an old version late.
    mirror = spark.createDataFrame([repo(1, "a", DAYS[0]), repo(1, "tie", DAYS[4]), repo(None, "x", DAYS[0])], REPOSITORY_SCHEMA)
    rows = [
        repo(1, "a", DAYS[1], stars=5) + (1,),
        repo(1, "b", DAYS[4]) + (2,),
        repo(1, "c", DAYS[4]) + (3,),
        repo(1, "a", DAYS[2], archived=True) + (9,),
        repo(1, "c", DAYS[6], stars=7) + (4,),
        repo(2, "z", DAYS[3]) + (4,),
    ]
    landing = spark.createDataFrame(rows + rows[:3], REPOSITORY_LANDING_SCHEMA)
    found = history.repository_history(mirror, landing).orderBy("repository_id", "valid_from").collect()
    assert [(r.repository_id, r.repo_name, r.is_archived, r.valid_from, r.valid_to, r.is_current) for r in found] == [
        (1, "a", False, DAYS[0], DAYS[2], False),
        (1, "a", True, DAYS[2], DAYS[4], False),
        (1, "c", False, DAYS[4], None, True),
        (2, "z", False, DAYS[3], None, True),
    ]


def test_marks_run_on_through_stale_and_empty_loads(spark):
    schema = "_fivetran_synced timestamp_ntz"
    mirror = spark.createDataFrame([(DAYS[2],)], schema)
    landing = spark.createDataFrame([(DAYS[3], 1), (DAYS[3], 1), (DAYS[1], 1), (DAYS[0], 2), (DAYS[8], 4)], f"{schema}, extract_id bigint")
    other = spark.createDataFrame([(DAYS[5], 3)], f"{schema}, extract_id bigint")
    found = history.load_freshness_history({"a": (mirror, landing), "b": (mirror.limit(0), other)})
    rows = {(r.table_name, r.extract_id): tuple(r[2:]) for r in found.collect()}
    assert rows == {
        ("a", 1): (DAYS[2], DAYS[3], 2, True),
        ("a", 2): (DAYS[3], DAYS[3], 0, False),
        ("a", 3): (DAYS[3], DAYS[3], 0, False),
        ("a", 4): (DAYS[3], DAYS[8], 1, True),
        ("b", 1): (None, None, 0, False),
        ("b", 2): (None, None, 0, False),
        ("b", 3): (None, DAYS[5], 1, True),
        ("b", 4): (DAYS[5], DAYS[5], 0, False),
    }


def test_the_dashboard_reads_the_stored_activity_only(spark, small_dir):
    files = jobs.dashboard_refresh(spark, small_dir).inputFiles()
    assert files and all("/activity/" in name for name in files)
