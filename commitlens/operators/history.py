"""What the landed extracts tell about the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlens.operators import models as m
from commitlens.operators.upsert import EXTRACT, extract_rank, newest


def repository_history(repositories: DataFrame, landing: DataFrame) -> DataFrame:
    """Each repository's attributes over time: the columns of the dimension,
    ``valid_from``, ``valid_to`` and ``is_current``.

    All rows of the mirror and of the extracts are versions, ordered by their
    load marker. Of versions with the same marker the one stays that an upsert
    would keep. Neighbouring versions that agree in all attributes are one
    period, which lasts until the next one starts. Rows without an id are left out.
    """
    columns, marker = repositories.columns, "_fivetran_synced"
    mirrored = repositories.withColumn(EXTRACT, F.lit(None).cast("bigint"))
    landed = landing.select(*columns, extract_rank(landing).alias(EXTRACT))
    versions = newest(mirrored.unionByName(landed).where("id is not null"), "id", columns, marker, within=[marker])
    staged = m.stg_repository(versions)
    dimension = m.dim_repository(staged).columns
    by_time = Window.partitionBy("repository_id").orderBy("valid_from")
    attributes = F.struct(*dimension[1:])
    rows = staged.select(*dimension, F.col(marker).alias("valid_from"))
    starts = rows.withColumn("_before", F.lag(attributes).over(by_time)).where(
        F.col("_before").isNull() | ~attributes.eqNullSafe(F.col("_before"))
    )
    last = F.lead(F.lit(True)).over(by_time).isNull()
    return starts.select(*dimension, "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), last.alias("is_current"))


def load_freshness_history(tables: dict[str, tuple[DataFrame, DataFrame]], marker: str = "_fivetran_synced") -> DataFrame:
    """Freshness of each table run by run, every landed extract being one run.

    ``tables`` names pairs of a mirror and its landing table. Each run has a row
    for each table, also where it brought none: the newest marker before and
    after it, how many rows were newer than that, and whether the mark moved.
    """
    runs = None
    for _, landing in tables.values():
        runs = landing.select("extract_id") if runs is None else runs.union(landing.select("extract_id"))
    runs, history = runs.distinct(), None
    for name, (mirror, landing) in tables.items():
        # The mirror stands before the first run. One small row per run.
        marks = (
            mirror.agg(F.max(marker).alias("mark")).select(F.lit(None).cast("bigint").alias("extract_id"), F.lit(0).alias("is_run"), "mark")
            .union(landing.groupBy("extract_id").agg(F.max(marker)).select("extract_id", F.lit(1), f"max({marker})"))
            .union(runs.select("extract_id", F.lit(1), F.lit(None)))
            .groupBy("is_run", "extract_id")
            .agg(F.max("mark").alias("mark"))
        )
        order = Window.partitionBy(F.lit(name)).orderBy("is_run", "extract_id")
        upto = lambda end: F.max("mark").over(order.rowsBetween(Window.unboundedPreceding, end))
        seen = marks.select("*", upto(-1).alias("previous_mark"), upto(0).alias("latest_mark")).where("is_run = 1").drop("mark", "is_run")
        newer = landing.select("extract_id", marker).join(seen, "extract_id").where(f"previous_mark is null or {marker} > previous_mark")
        counts = newer.groupBy("extract_id").agg(F.count("*").alias("new_rows"))
        rows = seen.join(counts, "extract_id", "left").select(
            "extract_id",
            F.lit(name).alias("table_name"),
            "previous_mark",
            "latest_mark",
            F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
            (F.col("latest_mark").isNotNull() & ~F.col("latest_mark").eqNullSafe(F.col("previous_mark"))).alias("is_fresh"),
        )
        history = rows if history is None else history.unionByName(rows)
    return history
