"""Data-quality checks and load reports.

Each ``check_*`` returns the violating rows (empty means pass), so failures
stay distributed; ``run_checks`` reduces them to one count per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Earliest plausible commit day; days before it are reported as invalid.
COMMIT_DATE_FLOOR = dt.date(2005, 4, 1)

CHECK_REPORT_COLUMNS = ["check_name", "severity", "failures", "status"]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per repeated non-NULL value with ``n_records``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row.

    The parent side is reduced to its distinct keys before a left anti join;
    a hot child key is split by adaptive skew-join handling.
    """
    parents = (
        parent.select(F.col(field).alias("__parent_key"))
        .filter(F.col("__parent_key").isNotNull())
        .distinct()
    )
    return (
        child.filter(F.col(column).isNotNull())
        .join(parents, F.col(column) == F.col("__parent_key"), "left_anti")
        .select(child.columns)
    )


def _out_of_range(day: F.Column, as_of: dt.date | None) -> F.Column:
    upper = F.lit(as_of) if as_of is not None else F.current_date()
    return (day > upper) | (day < F.lit(COMMIT_DATE_FLOOR))


def check_commit_date_valid(activity: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Activity rows dated after ``as_of`` (default today) or before 2005-04-01.

    Both bounds pass, and so does a NULL date.
    """
    return activity.filter(_out_of_range(F.col("commit_date"), as_of))


def check_activity_has_repository(activity: DataFrame) -> DataFrame:
    """Days of commits whose repository is unknown: a NULL ``repository_id``."""
    return check_not_null(activity, "repository_id")


def predicate_flags(activity: DataFrame, as_of: dt.date) -> DataFrame:
    """The comparison, OR and NULL predicates of the checks, per activity row."""
    day = F.col("commit_date")
    before = day < F.lit(COMMIT_DATE_FLOOR)
    after = day > F.lit(as_of)
    return activity.select(
        "repository_id",
        "commit_date",
        before.alias("before_floor"),
        after.alias("after_as_of"),
        (before | after).alias("out_of_range"),
        F.col("repository_id").isNull().alias("id_missing"),
    )


def _rows_by(df: DataFrame, *columns: str | F.Column) -> DataFrame:
    """How many rows ``n`` of ``df`` share the same values."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def _with_parent(rows: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Add ``is_known``: whether ``parent`` has the value of ``column``."""
    known = parent.select(F.col(field).alias(column)).distinct().withColumn("is_known", F.lit(True))
    return rows.join(known, column, "left")


def _failures(rows: DataFrame, **failing: F.Column) -> DataFrame:
    """One row per check with the sum of its column, from one pass over ``rows``."""
    sums = rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name) for name, n in failing.items()])
    return sums.unpivot([], list(failing), "check_name", "failures")


def _status(report: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return report.select("check_name", "severity", "failures", status.alias("status"))


def run_checks(
    repositories: DataFrame,
    commits: DataFrame,
    activity: DataFrame,
    dim: DataFrame,
    as_of: dt.date | None = None,
) -> DataFrame:
    """The ten data checks as ``check_name, severity, failures, status``.

    Rows are first counted by the key that a check is about. So missing, repeated
    and unknown values of a key come out of one pass over its table, and a hot key
    is one row in the joins. ``activity_repository_exists`` is a warning: it
    reports without failing.
    """
    n = F.col("n")
    rows_if = lambda condition: F.when(condition, n)
    missing = F.col("repository_id").isNull()
    unknown = ~missing & F.col("is_known").isNull()
    late_or_early = F.coalesce(_out_of_range(F.col("commit_date"), as_of), F.lit(False)).alias("out_of_range")
    owners = _with_parent(_rows_by(commits, "repository_id"), "repository_id", repositories, "id")
    days = _with_parent(_rows_by(activity, "repository_id", late_or_early), "repository_id", dim, "repository_id")
    report = (
        _failures(
            _rows_by(repositories, "id"),
            repository_id_not_null=rows_if(F.col("id").isNull()),
            repository_id_unique=F.when(F.col("id").isNotNull() & (n > 1), 1),
        )
        .union(
            _failures(
                _rows_by(commits, "sha"),
                commit_sha_not_null=rows_if(F.col("sha").isNull()),
                commit_sha_unique=F.when(F.col("sha").isNotNull() & (n > 1), 1),
            )
        )
        .union(_failures(owners, commit_repository_not_null=rows_if(missing), commit_repository_exists=rows_if(unknown)))
        .union(
            _failures(
                days,
                activity_repository_not_null=rows_if(missing),
                activity_repository_exists=rows_if(unknown),
                activity_has_repository=rows_if(missing),
                activity_commit_date_valid=rows_if(F.col("out_of_range")),
            )
        )
    )
    severity = F.when(F.col("check_name") == "activity_repository_exists", "warn").otherwise("error")
    return _status(report.withColumn("severity", severity))


def check_fresh_load(
    tables: Mapping[str, DataFrame], marks: DataFrame, version_col: str = "_fivetran_synced"
) -> DataFrame:
    """Per load-marks row: newest marker, rows newer than the previous mark, freshness.

    All tables are reduced in one pass to (table_name, previous_mark)
    statistics. Only marks rows naming one of ``tables`` take part in that
    pass, and they are distinct (table, mark) pairs: one per table in a
    keyed marks table, so the broadcast side is bounded by the number of
    tables passed in. Partial aggregation leaves each task a few rows per
    table, so a large table does not become one hot group. Fresh means the
    newest marker is non-NULL and differs from the previous one (a NULL
    previous mark counts as different).
    """
    markers = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), F.col(version_col).alias("__mark"))
        markers = part if markers is None else markers.unionByName(part)
    marks = marks.select("table_name", "previous_mark")
    prev = F.col("previous_mark")
    if markers is None:
        stats = marks.select(
            "table_name",
            "previous_mark",
            F.lit(None).cast("timestamp_ntz").alias("latest_mark"),
            F.lit(0).cast("bigint").alias("new_rows"),
        ).limit(0)
    else:
        named = marks.filter(F.col("table_name").isin(list(tables))).distinct()
        is_new = F.when(prev.isNull(), F.col("__mark").isNotNull()).otherwise(
            F.col("__mark") > prev
        )
        # A table without a marks row has no previous mark to compare with;
        # its rows drop out at the inner join instead of forming a group.
        stats = (
            markers.join(F.broadcast(named), "table_name")
            .groupBy("table_name", "previous_mark")
            .agg(
                F.max("__mark").alias("latest_mark"),
                F.count_if(F.coalesce(is_new, F.lit(False))).alias("new_rows"),
            )
        )
    s = stats.alias("s")
    m = marks.alias("m")
    on = (F.col("m.table_name") == F.col("s.table_name")) & F.col("m.previous_mark").eqNullSafe(
        F.col("s.previous_mark")
    )
    latest = F.col("s.latest_mark")
    return (
        m.join(s, on, "left")
        .select(
            F.col("m.table_name").alias("table_name"),
            F.col("m.previous_mark").alias("previous_mark"),
            latest.alias("latest_mark"),
            F.coalesce(F.col("s.new_rows"), F.lit(0)).cast("bigint").alias("new_rows"),
            (latest.isNotNull() & ~latest.eqNullSafe(F.col("m.previous_mark"))).alias("is_fresh"),
        )
    )


def classify_commit_landing(landing: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Landing commit rows with ``reason`` (NULL when accepted).

    The first failing of: ``null_sha``, ``null_repository_id``,
    ``unknown_repository``. ``known_ids`` has one column ``repository_id``;
    one left join classifies every row, accepted or not.
    """
    known = (
        known_ids.select("repository_id")
        .filter(F.col("repository_id").isNotNull())
        .distinct()
        .select(F.col("repository_id").alias("__known_id"))
    )
    joined = landing.join(known, landing["repository_id"] == F.col("__known_id"), "left")
    reason = (
        F.when(F.col("sha").isNull(), F.lit("null_sha"))
        .when(F.col("repository_id").isNull(), F.lit("null_repository_id"))
        .when(F.col("__known_id").isNull(), F.lit("unknown_repository"))
    )
    return joined.select(*[landing[c] for c in landing.columns], reason.alias("reason"))


def classify_commits(commits: DataFrame, known_ids: DataFrame, as_of: dt.date) -> DataFrame:
    """Commit rows with the ``reason`` for which they would fail a data check:
    those of ``classify_commit_landing``, else ``invalid_date``."""
    day = F.to_date("committer_date")
    invalid = F.when(_out_of_range(day, as_of), F.lit("invalid_date"))
    return classify_commit_landing(commits, known_ids).withColumn("reason", F.coalesce("reason", invalid))


def classify_repository_landing(landing: DataFrame) -> DataFrame:
    """Landing repository rows with ``reason`` ``null_id`` (NULL when accepted).

    Repeated ids are not rejected: the upsert resolves them.
    """
    reason = F.when(F.col("id").isNull(), F.lit("null_id"))
    return landing.select(*landing.columns, reason.alias("reason"))


def landing_load_report(
    table_name: str,
    mirror: DataFrame,
    landing: DataFrame,
    key: str,
    version_col: str = "_fivetran_synced",
    extract_col: str = "extract_id",
) -> DataFrame:
    """One row describing what folding ``landing`` into ``mirror`` will do.

    Landing rows are first grouped on all their columns (partial aggregation
    collapses repeats before the shuffle); the distinct rows carry a
    multiplicity, so repeat, keyless and stale counts follow from one join
    with the mirror's newest marker per key.
    """
    cols = [c for c in landing.columns if c != extract_col]
    distinct_rows = landing.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    mirror_marks = (
        mirror.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version_col).alias("__mirror_mark"))
    )
    keyless = distinct_rows.filter(F.col(key).isNull()).agg(
        F.sum("__n").alias("null_key_rows"),
        F.sum(F.col("__n") - 1).alias("keyless_repeats"),
    )
    per_key = (
        distinct_rows.filter(F.col(key).isNotNull())
        .select(key, version_col, "__n")
        .join(mirror_marks, key, "left")
        .groupBy(key)
        .agg(
            F.sum("__n").alias("__rows"),
            F.sum(F.col("__n") - 1).alias("__repeats"),
            F.sum(F.when(F.col(version_col) < F.col("__mirror_mark"), F.col("__n"))).alias(
                "__stale"
            ),
            F.max(version_col).alias("__landed_mark"),
            F.max("__mirror_mark").alias("__mirror_mark"),
        )
    )
    absent = F.col("__mirror_mark").isNull()
    keyed = per_key.agg(
        F.sum("__rows").alias("keyed_rows"),
        F.sum("__repeats").alias("keyed_repeats"),
        F.sum("__stale").alias("stale_rows"),
        F.count_if(absent).alias("new_keys"),
        F.count_if(absent | (F.col("__landed_mark") >= F.col("__mirror_mark"))).alias(
            "applied_keys"
        ),
    )
    zero = F.lit(0)
    keyed_long = keyed.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("keyed_rows"), zero).alias("keyed_rows"),
        F.coalesce(F.col("keyed_repeats"), zero).alias("keyed_repeats"),
        F.coalesce(F.col("stale_rows"), zero).alias("stale_rows"),
        "new_keys",
        "applied_keys",
    )
    keyless_long = keyless.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("null_key_rows"), zero).alias("null_key_rows"),
        F.coalesce(F.col("keyless_repeats"), zero).alias("keyless_repeats"),
    )
    out = keyed_long.join(keyless_long, "table_name")
    return out.select(
        "table_name",
        (F.col("keyed_rows") + F.col("null_key_rows")).cast("bigint").alias("landed_rows"),
        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
        (F.col("keyed_repeats") + F.col("keyless_repeats")).cast("bigint").alias("repeated_rows"),
        F.col("stale_rows").cast("bigint").alias("stale_rows"),
        F.col("new_keys").cast("bigint").alias("new_keys"),
        F.col("applied_keys").cast("bigint").alias("applied_keys"),
    )


def extract_quality_report(
    table_name: str,
    landing: DataFrame,
    key: str,
    version_col: str = "_fivetran_synced",
    extract_col: str = "extract_id",
    repository_col: str | None = None,
) -> DataFrame:
    """Per extract: rows, keyless rows, repeats inside the extract, NULL
    repository ids (commits only) and the marker range."""
    distinct_rows = landing.groupBy(*landing.columns).agg(F.count(F.lit(1)).alias("__n"))
    null_repo = (
        F.sum(F.when(F.col(repository_col).isNull(), F.col("__n")).otherwise(0))
        if repository_col
        else F.lit(0)
    )
    return distinct_rows.groupBy(extract_col).agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("__n")).otherwise(0)).cast("bigint").alias(
            "null_key_rows"
        ),
        F.sum(F.col("__n") - 1).cast("bigint").alias("repeated_rows"),
        null_repo.cast("bigint").alias("null_repository_rows"),
        F.min(version_col).alias("min_marker"),
        F.max(version_col).alias("max_marker"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col(extract_col).alias("extract_id"),
        "rows",
        "null_key_rows",
        "repeated_rows",
        "null_repository_rows",
        "min_marker",
        "max_marker",
    )
