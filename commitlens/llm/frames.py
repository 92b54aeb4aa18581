"""Small helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder on any file system Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def filled(column: str) -> F.Column:
    """The text column with NULL as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under spark.checkpoint.dir, which all executors share.

    Raises ValueError if the session names none: a machine-local folder would
    lose data on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    This cuts the lineage: a lost executor costs no more than the step that
    was running.
    """
    spark = frame.sparkSession
    path = shared_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def unused(frame: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(frame: DataFrame, *names: str) -> list[F.Column]:
    """All columns of a frame but those that an operator is about to add."""
    return [F.col(f"`{c}`") for c in frame.columns if c.lower() not in names]


def shielded(documents: DataFrame, operate: Callable[[DataFrame], DataFrame], needs: tuple[str, ...]) -> DataFrame:
    """Apply an operator that keeps or orders rows, whatever else they hold.

    Columns other than those in ``needs`` get neutral names meanwhile, so none
    of them can clash with one that the operator adds.
    """
    inner = {c: c if c in needs else f"_carried_{n}" for n, c in enumerate(documents.columns)}
    result = operate(documents.toDF(*inner.values()))
    return result.select(*[F.col(new).alias(old) for old, new in inner.items()])
