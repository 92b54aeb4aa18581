"""Versions of a mirror: what a load rewrites, keeps and reports."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commitlens.operators.upsert import sync_upsert
from commitlens.plans import jobs
from commitlens.sources import io
from commitlens.sources.schemas import COMMIT_LANDING_SCHEMA, COMMIT_SCHEMA
from commitlens.streaming.mirror import Mirror
from commitlens.streaming.pipeline import commit_mirror, repository_mirror

T0, T1, T2 = (dt.datetime(2025, month, 1) for month in (1, 2, 3))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def commit(sha, message="m", marker=T0):
    return (sha, 1, None, None, None, None, "x@example.org", T0, message, marker)


def landed(spark, *rows):
    return spark.createDataFrame(list(rows), COMMIT_LANDING_SCHEMA)


def files(mirror):
    return {str(f) for f in mirror.rows(mirror.version()).select("_metadata.file_path").distinct().toPandas()["file_path"]}


@pytest.fixture()
def mirror(spark, tmp_path):
    # Made-up commits, some without a key.
    rows = [commit(f"s{i}") for i in range(200)] + [commit(None, "keyless")] * 2
    spark.createDataFrame(rows, COMMIT_SCHEMA).write.parquet(str(tmp_path / "raw"))
    made = commit_mirror(spark, str(tmp_path / "mirror"), str(tmp_path / "raw"), buckets=32, keep=2)
    made.fold(landed(spark))
    return made


def test_a_small_load_leaves_most_files_in_place(spark, mirror):
    before = files(mirror)
    mirror.fold(landed(spark, commit("s1", "new", T1) + (1,), commit("s2", "new", T1) + (1,)))
    after = files(mirror)
    assert len(before) > 25 and 1 <= len(after - before) <= 2
    assert mirror.read().where("message = 'new'").count() == 2


def test_only_real_changes_make_versions(spark, mirror):
    first = mirror.version()
    stale = commit("s1", "stale", dt.datetime(2020, 1, 1)) + (1,)
    assert mirror.fold(landed(spark, stale, commit(None, "keyless") + (1,))) == first
    changing = landed(spark, stale, commit("s1", "new", T1) + (2,), commit("z", "new", T1) + (2,), commit(None, "other") + (2,))
    version = mirror.fold(changing, "load")
    assert version.number == 1
    assert mirror.fold(changing, "load") == mirror.fold(changing) == version
    found = {(r["change"], r["sha"], r["message"]) for r in mirror.changes(version).collect()}
    assert found == {("update", "s1", "new"), ("insert", "z", "new"), ("insert", None, "other")}


def test_a_repeat_in_a_later_extract_is_remembered_but_no_change(spark, mirror):
    mirror.fold(landed(spark, commit("s1", "first", T1) + (3,)))
    repeated = mirror.fold(landed(spark, commit("s1", "first", T1) + (9,)))
    assert mirror.changes(repeated).count() == 0
    mirror.fold(landed(spark, commit("s1", "between", T1) + (6,)))
    assert mirror.read().where("sha = 's1'").first()["message"] == "first"


def test_many_extracts_are_written_once_and_equal_single_loads(spark, mirror, tmp_path):
    # Made-up extracts: updates, repeats, stale rows, a late winner on an equal marker.
    rows = [commit(f"s{i}", f"v{n}", T1 + dt.timedelta(n % 3)) + (n,) for n in range(1, 4) for i in range(n, 220, n)]
    rows += [commit(None, f"keyless {n // 2}") + (n,) for n in range(1, 4)]
    single = commit_mirror(spark, str(tmp_path / "single"), str(tmp_path / "raw"), buckets=2)
    single.fold(landed(spark))
    expected = [single.fold(landed(spark, *[r for r in rows if r[-1] == n])) for n in range(1, 4)]
    made = mirror.fold_each(landed(spark, *rows))
    assert len(os.listdir(f"{mirror.root}/parts")) <= 2
    assert [v.number for v in made.values()] == list(dict.fromkeys(v.number for v in expected))
    assert bag(mirror.read(made[2].number)) == bag(single.read(expected[1].number))
    assert bag(mirror.changes(*made.values())) == bag(single.changes(*dict.fromkeys(expected)))
    assert mirror.fold_each(landed(spark, *rows)) == {}


def test_each_bucket_has_its_own_task(spark, mirror):
    tasks = spark.read.parquet(mirror._path(mirror.version().parts[0])).select("_bucket", "_metadata.file_name").distinct()
    # Files are named after the task that wrote them.
    names = [row["file_name"].split("-")[1] for row in tasks.collect()]
    assert len(names) == len(set(names)) > 25


def test_kept_versions_stay_readable_and_unused_parts_go(spark, mirror):
    for n in range(1, 5):
        mirror.fold(landed(spark, *[commit(f"s{i}", f"v{n}", T1 + dt.timedelta(n)) + (n,) for i in range(200)]))
    assert mirror.read(3).where("message = 'v3'").count() == mirror.read(4).where("message = 'v4'").count() == 200
    stored = [f for _, _, names in os.walk(f"{mirror.root}/parts") for f in names if f.endswith(".parquet")]
    assert len(stored) <= 3 * 32


def test_an_interrupted_load_leaves_the_last_version(spark, mirror, monkeypatch):
    before = bag(mirror.read())

    def crash(*_):
        raise OSError("made-up crash before the version is published")

    batch = landed(spark, commit("s1", "new", T1) + (1,))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Mirror, "_publish", crash)
        mirror.fold(batch, "load")
    assert bag(mirror.read()) == before
    mirror.fold(batch, "load")
    assert mirror.read().where("message = 'new'").count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", ["commits", "repositories"])
def test_extracts_in_any_order_equal_one_upsert(spark, data_root, tmp_path, folder, table):
    base = os.path.join(data_root, folder)
    make, key, source, landing = (
        (commit_mirror, "sha", io.source_commit, io.source_commit_landing)
        if table == "commits"
        else (repository_mirror, "id", io.source_repository, io.source_repository_landing)
    )
    rows = landing(spark, f"{base}/{'commit' if table == 'commits' else 'repository'}_landing.parquet").cache()
    mirror = make(spark, str(tmp_path / "mirror"), f"{base}/{table}.parquet")
    for low, high in ((20, 30), (1, 9), (10, 19), (5, 25)):
        mirror.fold(rows.where(F.col("extract_id").between(low, high)))
    assert bag(mirror.read()) == bag(sync_upsert(source(spark, f"{base}/{table}.parquet"), rows, key))
    rows.unpersist()


def test_changes_of_all_versions_lead_to_the_same_mirror(spark, small_dir):
    base = io.source_commit(spark, f"{small_dir}/commits.parquet")
    rows = io.source_commit_landing(spark, f"{small_dir}/commit_landing.parquet")
    keyed, keyless = {}, set()
    for row in sync_upsert(base, rows.limit(0), "sha").collect():
        keyed[row["sha"]] = tuple(row)
        keyless |= {tuple(row)} if row["sha"] is None else set()
    changes = jobs.versioned_commit_mirror(spark, small_dir).collect()
    per_extract = Counter((r["extract_id"], r["sha"]) for r in changes if r["sha"] is not None)
    assert max(per_extract.values()) == 1
    for extract, change, *row in sorted(changes, key=lambda r: r["extract_id"]):
        if row[0] is None:
            assert change == "insert" and tuple(row) not in keyless
            keyless.add(tuple(row))
        else:
            assert (change == "update") == (row[0] in keyed) and keyed.get(row[0]) != tuple(row)
            keyed[row[0]] = tuple(row)
    keyed.pop(None, None)
    assert Counter([*keyed.values(), *keyless]) == bag(sync_upsert(base, rows, "sha"))
