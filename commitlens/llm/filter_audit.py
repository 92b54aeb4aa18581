"""How text filters work together, and what each of them is worth.

Filters in a row hide each other's work: what one removes, a later one would
often have removed as well. The audit states, for every order of the filters,
what each step removes, and gives each filter its fair share of all removals.

Everything follows from a game in which a coalition of filters is worth the
documents that fail any of them. Spark counts the documents of each part by the
set of filters that they fail; with five filters that is at most 32 counts a
part. Steps are differences of two coalitions. The Hart-Mas-Colell potential of
a coalition is its worth plus the potentials of the coalitions with one filter
fewer, divided by its size. The Shapley value of a filter is the potential of all
filters minus that of all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored

#: Short, repetitive, shouting, with symbols, and copied texts.
FILTERS = "ABCDE"
ORDERS = factorial(len(FILTERS))
COALITIONS = 1 << len(FILTERS)
_COPIED = 1 << FILTERS.index("E")
_SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(65, 91))

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failures(text: bytes) -> int:
    """The set of filters A to D that a UTF-8 text fails, as bits."""
    words = text.split()  # splits bytes at ASCII white space only
    n_chars = len(text.decode()) if not text.isascii() else len(text)
    failed = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > 5 * n_chars,
        len(text.translate(None, _SYMBOLS)) < len(text),
    )
    return sum(1 << n for n, fails in enumerate(failed) if fails)


def potentials(worth: np.ndarray) -> np.ndarray:
    """``ORDERS`` times the potential of each coalition; whole numbers."""
    found = np.zeros(COALITIONS, object)
    for coalition in range(1, COALITIONS):
        members = [1 << n for n in range(len(FILTERS)) if coalition >> n & 1]
        below = sum(found[coalition ^ member] for member in members)
        found[coalition] = (ORDERS * int(worth[coalition]) + below) // len(members)
    return found


def audit(failed: np.ndarray) -> list[tuple]:
    """All steps of all orders of one part, without the part's name.

    ``failed[s]`` has the numbers of all, good and toxic documents that fail
    exactly the filters in ``s``.
    """
    sets = np.arange(COALITIONS)
    worth = ((sets[:, None] & sets[None, :]) != 0).astype(np.int64) @ failed
    everyone, total = COALITIONS - 1, int(failed[:, 0].sum())
    potential = potentials(worth[:, 0])
    rows = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[n] for n in order), 0
        for step, n in enumerate(order, 1):
            own = 1 << n
            removed, good, toxic = (int(v) for v in worth[before | own] - worth[before])
            before |= own
            rows.append((
                name, step, total - int(worth[before, 0]), removed, int(worth[own, 0]) - removed,
                int(worth[everyone, 0] - worth[everyone ^ own, 0]), good, toxic,
                int(potential[everyone] - potential[everyone ^ own]),
            ))
    return rows


def _failure_sets(documents: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """``part, failed, n, good, toxic``: documents by the filters that they fail.

    Of each text, one copy passes filter E. So the copies are all documents less
    one for each distinct text, and no document has to meet its copies again.
    """

    @F.pandas_udf("int")
    def failed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([failures(t) for t in batch], dtype="int32")

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    read = documents.select(
        F.col("doc_id").alias("id"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_key"),
        failed(text).alias("failed"),
    )
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    marked = read.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    # Copies of one text shrink to a row of each task before they are shuffled.
    alike = stored(marked.groupBy("text_key", "part", "failed", "good", "toxic").agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id")).alias("first")
    ), "alike")
    originals = F.min(F.struct("first", "part", "failed", "good", "toxic")).alias("o")
    copies = alike.select("part", (F.col("failed") + _COPIED).alias("failed"), "n", "good", "toxic")
    first = alike.groupBy("text_key").agg(originals).select("o.part", "o.failed", "o.good", "o.toxic")
    moved = first.select("part", F.explode(F.array(
        F.struct("failed", F.lit(1).cast("long").alias("n"), "good", "toxic"),
        F.struct((F.col("failed") + _COPIED).alias("failed"), F.lit(-1).cast("long").alias("n"), "good", "toxic"),
    )).alias("m")).select("part", "m.*")
    return copies.unionByName(moved).groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def filter_audit(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """The audit of the filters over each value of the column ``part``.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic`` (1 is good, or toxic) for any of them. One row per
    part, order of the filters and step: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (they fail its filter, but an earlier one
    removed them), ``unique_fails`` (they fail no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what the filter removes
    summed over all orders.

    A text is a copy if a smaller ``doc_id`` has the same; of rows that share id
    and text one is the original, and rows without an id come last. NULL texts
    are empty, a NULL part is the empty string. No documents give no rows.
    """

    def audit_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in AUDIT.split(", ")]
        for frame in frames:
            for name, sets in zip(frame["part"], frame["sets"]):
                failed = np.zeros((COALITIONS, 3), np.int64)
                for entry in sets:
                    failed[entry["failed"]] = entry["n"], entry["good"], entry["toxic"]
                yield pd.DataFrame([(name, *row) for row in audit(failed)], columns=names)

    # At most COALITIONS entries in each list.
    counted = _failure_sets(documents, labels, F.col(f"`{part}`"))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    return parts.mapInPandas(audit_parts, AUDIT)
