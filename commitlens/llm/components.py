"""Connected components of a graph that is given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked id: ``id, root``, the smallest id in it.

    ``links`` has ``a`` and ``b``. Large and small stars take turns: each id
    hands its larger neighbours to its smallest one, then all of its smaller
    neighbours, until every id hangs on its root alone. That takes a number of
    rounds that grows with the logarithm of the graph. Each round is written to
    the shared folder. Ids with many neighbours are summed up before they are
    shuffled, and joins on them can be split.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        # Large star: every id links its larger neighbours to the smallest of all.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Small star: every id links its smaller neighbours, and itself, to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        new = stored(small.where("a != b").distinct(), "edges")
        # Edges between fixed points no longer change.
        if new.count() == edges.count() and new.join(edges, ["a", "b"], "left_anti").isEmpty():
            return new.select(F.col("a").alias("id"), F.col("b").alias("root"))
        edges = new
