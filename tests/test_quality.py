"""Load reports on made-up landings with known answers.

Every table here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from commitlens.operators import quality as q

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)
T2 = dt.datetime(2025, 3, 1)


def test_fresh_load(spark):
    a = spark.createDataFrame([(1, T0), (2, T1)], "k int, _fivetran_synced timestamp_ntz")
    b = spark.createDataFrame([(1, T0)], "k int, _fivetran_synced timestamp_ntz")
    empty = a.limit(0)
    marks = spark.createDataFrame(
        [("a", T0), ("b", T0), ("c", None), ("d", None)],
        "table_name string, previous_mark timestamp_ntz",
    )
    out = {r.table_name: r for r in q.check_fresh_load({"a": a, "b": b, "c": a, "d": empty}, marks).collect()}
    assert (out["a"].latest_mark, out["a"].new_rows, out["a"].is_fresh) == (T1, 1, True)
    assert (out["b"].latest_mark, out["b"].new_rows, out["b"].is_fresh) == (T0, 0, False)
    assert (out["c"].new_rows, out["c"].is_fresh) == (2, True)
    assert (out["d"].latest_mark, out["d"].new_rows, out["d"].is_fresh) == (None, 0, False)


def test_fresh_load_counts_each_marks_row_on_its_own(spark):
    a = spark.createDataFrame(
        [(1, T0), (2, T1), (3, T2), (4, None)], "k int, _fivetran_synced timestamp_ntz"
    )
    marks = spark.createDataFrame(
        [("a", T0), ("a", T1), ("a", None), ("a", T0), ("z", T0)],
        "table_name string, previous_mark timestamp_ntz",
    )
    rows = q.check_fresh_load({"a": a}, marks).collect()
    got = sorted(
        ((r.table_name, r.previous_mark or dt.datetime.min, r.latest_mark, r.new_rows, r.is_fresh)
         for r in rows),
        key=lambda t: (t[0], t[1]),
    )
    assert got == [
        ("a", dt.datetime.min, T2, 3, True),
        ("a", T0, T2, 2, True),
        ("a", T0, T2, 2, True),
        ("a", T1, T2, 1, True),
        ("z", T0, None, 0, False),
    ]


def test_landing_report_counts(spark):
    mirror = spark.createDataFrame(
        [("a", T1), ("b", T1)], "sha string, _fivetran_synced timestamp_ntz"
    )
    landing = spark.createDataFrame(
        [
            ("a", T2, 1),
            ("a", T2, 2),  # the same row delivered again
            ("b", T0, 2),  # stale replay
            ("c", T1, 1),  # new key
            (None, T1, 1),
            (None, T1, 3),
        ],
        "sha string, _fivetran_synced timestamp_ntz, extract_id bigint",
    )
    row = q.landing_load_report("commits", mirror, landing, "sha").first()
    assert tuple(row) == ("commits", 6, 2, 2, 1, 1, 2)


def test_extract_report_counts(spark):
    landing = spark.createDataFrame(
        [("a", 1, T0, 1), ("a", 1, T0, 1), (None, None, T1, 1), ("b", 2, T2, 2)],
        "sha string, repository_id bigint, _fivetran_synced timestamp_ntz, extract_id bigint",
    )
    out = {r.extract_id: r for r in q.extract_quality_report(
        "commit_landing", landing, "sha", repository_col="repository_id").collect()}
    assert tuple(out[1])[2:] == (3, 1, 1, 1, T0, T1)
    assert tuple(out[2])[2:] == (1, 0, 0, 0, T2, T2)


def test_quarantine_reasons(spark):
    landing = spark.createDataFrame(
        [(None, None), ("x", None), ("y", 5), ("z", 1), ("", 1)],
        "sha string, repository_id bigint",
    )
    known = spark.createDataFrame([(1,), (None,)], "repository_id bigint")
    out = {r.sha: r.reason for r in q.classify_commit_landing(landing, known).collect()}
    assert out == {None: "null_sha", "x": "null_repository_id", "y": "unknown_repository", "z": None, "": None}


def test_run_checks_reads_commits_once_per_kind_of_key(spark, small_dir):
    from commitlens.plans import jobs

    plan = jobs.run_checks(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # By commit id, by repository, and for the activity fact.
    assert plan.count("Relation [sha#") == 3
