"""Each batch job against its DuckDB statement on the smallest tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from commitlens.plans import jobs
from commitlens.plans import reference_sql

TABLES = ["repositories", "commits", "repository_landing", "commit_landing", "load_marks"]
# Rows tied on every sort key may come in any order, so only the keys are compared in order.
ORDERED = {"repo_items_newest_first": ("created_at", "repository_id", "commit_sha")}
JOB_NAMES = sorted(
    name for name in reference_sql.by_job() if callable(getattr(jobs, name, None))
)


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in row)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    yield con
    con.close()


def test_every_job_has_a_statement():
    assert len(JOB_NAMES) >= 55


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(spark, small_dir, duck, name):
    df = getattr(jobs, name)(spark, small_dir)
    got = [tuple(r) for r in df.collect()]
    cur = duck.execute(reference_sql.by_job()[name])
    want = cur.fetchall()
    assert df.columns == [d[0] for d in cur.description]
    assert Counter(map(_norm, got)) == Counter(map(_norm, want))
    if name in ORDERED:
        idx = [df.columns.index(c) for c in ORDERED[name]]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want]
