"""Incremental loads of landed extracts into the mirrors with Structured Streaming.

A file stream over the landing folder feeds ``foreachBatch``; each micro-batch
folds its extracts into the mirror. The stream's checkpoint records which
landed files were folded, so a rerun picks up only new extracts and a stopped
run resumes where it left off. ``availableNow`` processes what has landed and
stops, like a scheduled load.

Extracts of any age are folded, so backfills and copies that keep their file
times are safe. A load that lost its checkpoint folds all extracts again, which
leaves the mirror as it is.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from commitlens.sources.io import conform
from commitlens.streaming.mirror import Mirror, Version


class LoadFailedError(RuntimeError):
    """A landed extract could not be folded into its mirror."""


#: Spark skips landed files that are older than this; its default is a week.
MAX_FILE_AGE = "36500d"

#: What Spark reads where a file lacks a column, by type.
_ABSENT = {
    "string": "'(column is missing)'",
    "bigint": f"cast('{-(2**63)}' as bigint)",
    "timestamp_ntz": "timestamp_ntz'0001-01-01 00:00:00'",
    "boolean": "true",
}


def _marking_absent(schema: StructType) -> StructType:
    """The schema under which missing columns read as the values of ``_ABSENT``
    instead of NULL."""
    default = lambda field: {"EXISTS_DEFAULT": _ABSENT[field.dataType.simpleString()]}
    return StructType([StructField(f.name, f.dataType, f.nullable, default(f)) for f in schema.fields])


def _check_columns(batch: DataFrame, landing: str, schema: StructType) -> None:
    """Raise MissingColumnError if any landed file lacks a declared column.

    One aggregation over the batch finds files in which a column never differs
    from the value that marks absence. Only of those, which are hardly any in a
    sound load, the driver reads the footers.
    """
    absent = [F.bool_and(F.col(f.name).eqNullSafe(F.expr(_ABSENT[f.dataType.simpleString()]))) for f in schema.fields]
    suspects = batch.groupBy("_file").agg(F.greatest(*absent).alias("suspect")).where("suspect").select("_file")
    for row in suspects.toLocalIterator():
        conform(batch.sparkSession.read.option("basePath", landing).parquet(row["_file"]), schema)


def fold_landing(
    landing: str,
    landing_schema: StructType,
    mirror: Mirror,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    on_version: Callable[[Version], None] | None = None,
) -> Mirror:
    """Fold every extract landed under ``landing`` into ``mirror`` and stop.

    ``on_version`` is called with the mirror's version after each micro-batch,
    for callers that maintain derived tables. Raises :class:`LoadFailedError` if
    any micro-batch fails.
    """
    spark = mirror.spark

    def fold(batch: DataFrame, batch_id: int) -> None:
        # The id in a checkpoint stays while the checkpoint does, so a replayed
        # batch is known by its name.
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        _check_columns(batch, landing, landing_schema)
        version = mirror.fold(conform(batch, landing_schema), f"{stream}/{batch_id}")
        if on_version is not None:
            on_version(version)

    reader = spark.readStream.schema(_marking_absent(landing_schema)).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing).select("*", F.col("_metadata.file_path").alias("_file"))
    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as err:  # the streaming error carries the failing batch
        raise LoadFailedError(f"load of {landing} failed: {err}") from err
    if query.exception() is not None:
        raise LoadFailedError(f"load of {landing} failed: {query.exception()}")
    return mirror
