"""A raw table kept as a mirror of its source, in versions.

Rows lie in buckets by a hash of their key. A load reads and rewrites only the
buckets that hold a key it brings, and of those only the ones that it changes
belong to the next version; all other files stay where they are. A version is
one row in a small log, which names for each bucket the part that holds it. So
a load that breaks off leaves the last complete version current, and readers of
a version never see its files change.

Rows remember the versions that they belong to. Many extracts can so be folded in
one pass, each making its own version, while each row is written only once.

Every row remembers the extract it came from. Extracts may therefore arrive in
any order, and again after a lost checkpoint, without reverting a row.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from commitlens.operators.upsert import EXTRACT, SINCE, UNTIL, ever_newest, extract_rank
from commitlens.sources.io import conform
from commitlens.sources.schemas import VERSION_COLUMN

BUCKET = "_bucket"
PART = "_part"
_LOG = "version bigint, load string, parts array<string>, changed array<bigint>"
#: Buckets are sized for this many bytes, at about so many bytes a stored row. One
#: task sorts a bucket, which takes two to three times as much memory.
BUCKET_BYTES, ROW_BYTES = 64 * 1024 * 1024, 200
MIN_BUCKETS = 16


@dataclass(frozen=True)
class Version:
    number: int
    #: For each bucket, the part that holds it.
    parts: tuple[str, ...]
    #: For each bucket, the version that last changed it.
    changed: tuple[int, ...]


class Mirror:
    """The mirror under ``root``, with the columns of ``schema`` and one row per
    non-NULL ``key``.

    Until the first load it shows the table at ``initial``, which may hold
    several rows per key. ``keep`` versions stay readable (all, if None); parts
    that none of them uses are removed if this object wrote them. ``buckets`` is
    the number of buckets of a new mirror, by default sized from its first rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, key: str, initial: str | None = None,
        buckets: int | None = None, keep: int | None = None,
    ) -> None:
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self.initial, self.keep = initial, keep
        self._buckets = buckets
        self._written: dict[str, set[int]] = {}

    # Versions ------------------------------------------------------------

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/versions")
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG)

    def version(self, number: int | None = None) -> Version | None:
        """A version by its number, else the latest; None if there is none."""
        log = self._log()
        row = (log if number is None else log.where(F.col("version") == number)).orderBy(F.desc("version")).first()
        return row and Version(row["version"], tuple(row["parts"]), tuple(row["changed"]))

    def read(self, number: int | None = None) -> DataFrame:
        """The rows of a version, by default of the latest."""
        found = self.version(number)
        if found is None and number is not None:
            raise KeyError(f"{self.root} has no version {number}")
        return self.rows(found).select(*self.schema.names)

    def rows(self, version: Version | None, buckets: set[int] | None = None) -> DataFrame:
        """Stored rows of a version, or of some of its buckets, with ``EXTRACT``
        and ``SINCE``. Without a version these are the initial rows."""
        if version is None:
            if self.initial is None:
                raise FileNotFoundError(f"{self.root} has no version and no initial table")
            initial = conform(self.spark.read.parquet(self.initial), self.schema)
            return initial.withColumns({EXTRACT: F.lit(None).cast("bigint"), SINCE: F.lit(0).cast("bigint")})
        stored = self._stored({(part, n) for n, part in enumerate(version.parts) if buckets is None or n in buckets})
        return stored.where((F.col(SINCE) <= version.number) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > version.number)))

    def _stored(self, places: set[tuple[str, int]]) -> DataFrame:
        """All rows in these buckets of these parts."""
        held = defaultdict(list)
        for part, bucket in sorted(places):
            held[part].append(bucket)
        added = {EXTRACT: LongType(), SINCE: LongType(), UNTIL: LongType(), PART: StringType(), BUCKET: IntegerType()}
        stored = [*self.schema.fields, *(StructField(name, kind) for name, kind in added.items())]
        reader = self.spark.read.schema(StructType(stored))
        parts = reader.option("basePath", f"{self.root}/parts").parquet(*[self._path(part) for part in held])
        # Only folder names are compared, so Spark lists no other files.
        return parts.where(reduce(Column.__or__, [(F.col(PART) == p) & F.col(BUCKET).isin(b) for p, b in held.items()]))

    def _path(self, part: str) -> str:
        return f"{self.root}/parts/{PART}={part}"

    # Loads ---------------------------------------------------------------

    def _bucket_of(self, buckets: int) -> Column:
        key = F.col(self.key)
        return F.pmod(F.when(key.isNull(), F.xxhash64(*self.schema.names)).otherwise(F.xxhash64(key)), F.lit(buckets)).cast("int")

    def fold(self, landed: DataFrame, load: str | None = None) -> Version:
        """Fold landed rows (with ``extract_id``) in and return the version that
        holds them: a new one, or the latest if they change nothing.

        ``load`` names the load; one that was folded before isn't folded again.
        """
        if load is not None:
            done = self._log().where(F.col("load") == load).select("version").first()
            if done is not None:
                return self.version(done["version"])
        latest = self.version()
        number = 0 if latest is None else latest.number + 1
        made = self._fold(latest, landed.withColumn(SINCE, F.lit(number).cast("bigint")), load)
        return made[-1] if made else latest

    def fold_each(self, landed: DataFrame) -> dict[int, Version]:
        """Fold every extract in as a load of its own, in rising ``extract_id``.

        All are folded in one pass over the mirror. Returns the version that each
        extract made; those that change nothing make none.
        """
        latest = self.version() or self.fold(landed.limit(0))
        extracts = landed.where("extract_id is not null").select("extract_id").distinct().orderBy("extract_id").collect()
        numbers = {row[0]: latest.number + n for n, row in enumerate(extracts, 1)}
        if not numbers:
            return {}
        order = self.spark.createDataFrame(list(numbers.items()), f"extract_id bigint, {SINCE} bigint")
        made = {version.number: version for version in self._fold(latest, landed.join(F.broadcast(order), "extract_id"), None)}
        return {extract: made[number] for extract, number in numbers.items() if number in made}

    def _fold(self, latest: Version | None, landed: DataFrame, load: str | None) -> list[Version]:
        """Fold landed rows in, each in the version ``SINCE``, and publish the versions."""
        # Keyless rows are all alike, whichever extract brought them.
        extract = F.when(F.col(self.key).isNotNull(), extract_rank(landed)).alias(EXTRACT)
        names = [*self.schema.names, EXTRACT, SINCE]
        batch, touched = landed.select(*self.schema.names, extract, SINCE), None
        if latest is None:
            old, first = self.rows(None) if self.initial is not None else batch.limit(0), 0
            rows = old.select(SINCE).unionByName(batch.select(SINCE)).count() if self._buckets is None else 0
            buckets = self._buckets or max(MIN_BUCKETS, math.ceil(rows * ROW_BYTES / BUCKET_BYTES))
        else:
            buckets, first = len(latest.parts), latest.number + 1
            touched = {row[0] for row in batch.select(self._bucket_of(buckets)).distinct().collect()}
            if not touched:
                return []
            old = self.rows(latest, touched)
        part = uuid.uuid4().hex
        rows = old.select(*names).unionByName(batch).withColumn(BUCKET, self._bucket_of(buckets))
        # One shuffle, with a task for each bucket, serves the choice of rows and the files.
        merged = ever_newest(rows.repartitionById(buckets, F.col(BUCKET)), self.key, self.schema.names, VERSION_COLUMN, [BUCKET])
        # Replaced rows stay beside their successors, so that changes are found without the older parts.
        merged.select(*names, UNTIL, BUCKET).write.partitionBy(BUCKET).parquet(self._path(part))
        self._written[part] = set(range(buckets)) if touched is None else touched
        if latest is None:
            return self._publish([Version(0, (part,) * buckets, (0,) * buckets)], load)
        changed = defaultdict(set)
        written = self._stored({(part, bucket) for bucket in touched}).where(F.col(SINCE) >= first)
        for bucket, number in written.select(BUCKET, SINCE).distinct().collect():
            changed[number].add(bucket)
        made, parts, last = [], list(latest.parts), list(latest.changed)
        for number in sorted(changed):
            for bucket in changed[number]:
                parts[bucket], last[bucket] = part, number
            made.append(Version(number, tuple(parts), tuple(last)))
        return self._publish(made, load) if made else []

    def _publish(self, versions: list[Version], load: str | None) -> list[Version]:
        entries = [(v.number, load, list(v.parts), list(v.changed)) for v in versions]
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        if self.keep is not None:
            self._remove_unused()
        return versions

    def _remove_unused(self) -> None:
        """Remove buckets that this object wrote and no kept version uses."""
        kept = self._log().orderBy(F.desc("version")).limit(self.keep).select(F.posexplode("parts").alias("bucket", "part"))
        used = {(row["part"], row["bucket"]) for row in kept.distinct().collect()}
        for part, buckets in self._written.items():
            for bucket in [b for b in buckets if (part, b) not in used]:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._path(part)}/{BUCKET}={bucket}")
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
                buckets.remove(bucket)

    # Changes -------------------------------------------------------------

    def differing(self, before: Version | None, after: Version | None) -> tuple[DataFrame, DataFrame]:
        """The rows of both versions in the buckets that changed between them."""
        if before is None or after is None:
            return self.rows(before), self.rows(after)
        buckets = {n for n, (old, new) in enumerate(zip(before.changed, after.changed)) if old != new}
        if not buckets:
            return self.rows(before).limit(0), self.rows(after).limit(0)
        return self.rows(before, buckets), self.rows(after, buckets)

    def changes(self, *versions: Version) -> DataFrame:
        """Rows that each ``version`` holds and the one before it lacks, with
        ``change``: ``update`` if that one holds the same key, else ``insert``."""
        if any(version.number == 0 for version in versions):
            raise ValueError("the first version has none before it")
        names, made, places = self.schema.names, defaultdict(list), set()
        for version in versions:
            changed = {(version.parts[n], n) for n, last in enumerate(version.changed) if last == version.number}
            places |= changed
            # All that a version changed lies in the part that its load wrote.
            made[next(iter(changed))[0]].append(version.number)
        stored = self._stored(places)
        among = lambda time: reduce(Column.__or__, [(F.col(PART) == p) & F.col(time).isin(n) for p, n in made.items()])
        old = stored.where(among(UNTIL) & F.col(self.key).isNotNull())
        old = old.select(F.col(self.key).alias("_key"), F.col(UNTIL).alias("_replaced"), F.struct(*names).alias("_old"))
        new = stored.where(among(SINCE)).join(old, (F.col(self.key) == F.col("_key")) & (F.col(SINCE) == F.col("_replaced")), "left")
        differs = F.col("_old").isNull() | ~F.struct(*names).eqNullSafe(F.col("_old"))
        change = F.when(F.col("_old").isNull(), "insert").otherwise("update").alias("change")
        return new.where(differs).select(F.col(SINCE).alias("version"), change, *names)
