"""Scans of the raw tables and sinks for the marts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitlens.sources.schemas import (
    COMMIT_LANDING_SCHEMA,
    COMMIT_SCHEMA,
    LOAD_MARKS_SCHEMA,
    REPOSITORY_LANDING_SCHEMA,
    REPOSITORY_SCHEMA,
)


class MissingColumnError(ValueError):
    """A declared source column is absent from the scanned table."""


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Extra source columns are dropped; a missing one raises, because a model
    that names a column the source lacks is broken, not empty.
    """
    present = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"source lacks declared columns: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Read a table by catalog name or by path (a path contains a slash)."""
    if "/" in location or ":" in location:
        return spark.read.format(fmt).load(location)
    return spark.read.table(location)


def source_repository(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Scan the raw repository mirror with its fifteen declared columns."""
    return conform(read_table(spark, location, fmt), REPOSITORY_SCHEMA)


def source_commit(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Scan the raw commit mirror with its ten declared columns."""
    return conform(read_table(spark, location, fmt), COMMIT_SCHEMA)


def source_repository_landing(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Scan landed repository extracts: the mirror columns plus ``extract_id``."""
    return conform(read_table(spark, location, fmt), REPOSITORY_LANDING_SCHEMA)


def source_commit_landing(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Scan landed commit extracts: the mirror columns plus ``extract_id``."""
    return conform(read_table(spark, location, fmt), COMMIT_LANDING_SCHEMA)


def source_load_marks(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Scan the previous run's load marks (``table_name``, ``previous_mark``)."""
    return conform(read_table(spark, location, fmt), LOAD_MARKS_SCHEMA)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model under a name without storing its rows.

    The view keeps the DataFrame's plan, including the file listing of any
    path it reads; ``plans.views`` publishes SQL views that re-read their
    named inputs on every query.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(
    df: DataFrame,
    target: str,
    partition_by: Iterable[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Store a model, replacing it in full, and return the stored rows.

    ``target`` is a path (contains a slash) or a catalog table name. A path
    must not be one the plan of ``df`` reads from.
    """
    # Static overwrite: the whole table is replaced, whatever the session default.
    writer = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    spark = df.sparkSession
    if "/" in target or ":" in target:
        writer.save(target)
        return spark.read.format(fmt).load(target)
    writer.saveAsTable(target)
    return spark.read.table(target)
