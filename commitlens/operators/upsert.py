"""Keyed upserts that keep a raw table a mirror of its source.

Rule: per non-NULL key the row with the newest load marker wins; on equal
markers a landed row beats a mirror row and a later extract beats an earlier
one; what is left goes to the row that is greatest by its columns in table
order (NULL lowest, text by code point). Rows with a NULL key can never be
matched: each distinct one is kept once. There are no deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The extract that a row came from; NULL for rows that no extract brought.
EXTRACT = "_extract"
#: When a row came, and when a better one replaced it (NULL: not yet).
SINCE, UNTIL = "_since", "_until"
_RANK, _KEYLESS = "_rank", "_keyless"


def extract_rank(landed: DataFrame, extract_col: str | None = "extract_id") -> Column:
    """The rank of landed rows on equal markers: above mirror rows, by extract."""
    lowest = F.lit(-(2**63))
    return F.coalesce(F.col(extract_col).cast("bigint"), lowest) if extract_col in landed.columns else lowest


def newest(
    rows: DataFrame, key: str, columns: list[str], version_col: str, within: list[str] | None = None, last: str | None = None
) -> DataFrame:
    """The row of each key that the rule keeps, and each distinct keyless row.

    ``rows`` has ``columns`` and ``EXTRACT``. Keys are compared within equal
    values of ``within``. Of otherwise equal rows, one with a false ``last``
    stays. ``row_number() == 1`` lets Spark insert a partial group limit before
    the shuffle, so repeated deliveries of a key are cut map-side.
    """
    row = F.struct(*columns)
    order = [F.col(version_col).desc_nulls_last(), F.col(EXTRACT).desc_nulls_last(), row.desc()]
    window = Window.partitionBy(*(within or []), key, F.when(F.col(key).isNull(), row)).orderBy(*order, *([last] if last else []))
    return rows.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def ever_newest(rows: DataFrame, key: str, columns: list[str], version_col: str, within: list[str]) -> DataFrame:
    """Every row that the rule keeps at some time, if rows come in the order of
    ``SINCE``, with ``UNTIL``. ``rows`` has ``columns``, ``EXTRACT`` and ``SINCE``.
    """
    best_first = [F.col(c).desc_nulls_last() for c in (version_col, EXTRACT, *columns)]
    window = Window.partitionBy(*within, key, _KEYLESS).orderBy(*best_first, SINCE)
    better = F.min(SINCE).over(window.rowsBetween(Window.unboundedPreceding, -1))
    keyed = rows.withColumn(_KEYLESS, F.when(F.col(key).isNull(), F.struct(*columns)))
    # A row stays until a better one comes, and never counts if that one was there before.
    kept = F.col(UNTIL).isNull() | (F.col(SINCE) < F.col(UNTIL))
    return keyed.withColumn(UNTIL, better).where(kept).drop(_KEYLESS)


def sync_upsert(
    current: DataFrame,
    batch: DataFrame,
    key: str,
    version_col: str = "_fivetran_synced",
    batch_order_col: str | None = "extract_id",
) -> DataFrame:
    """Fold a batch into a mirror and return the new mirror (mirror columns only).

    Replaying the same batch changes nothing, and a stale replay (older
    marker) never replaces a newer row.
    """
    columns = current.columns
    mirror = current.select(*columns, F.lit(None).cast("bigint").alias(EXTRACT))
    landed = batch.select(*columns, extract_rank(batch, batch_order_col).alias(EXTRACT))
    return newest(mirror.unionByName(landed), key, columns, version_col).select(*columns)


def current_state(mirror: DataFrame, key: str, version_col: str = "_fivetran_synced") -> DataFrame:
    """Collapse a mirror that holds several versions per key to its newest rows."""
    rows = mirror.withColumn(EXTRACT, F.lit(None).cast("bigint"))
    return newest(rows, key, mirror.columns, version_col).select(*mirror.columns)
