"""Approximate nearest neighbours by collision-counting hashing.

Every hash function is one random projection. The vectors are dealt into
blocks, and each block keeps, for every projection, its vectors in the order of
their projected values. A query opens a window around its own value in each of
these sorted arrays. The windows widen in steps (virtual rehashing), and a
vector collides once with the query for each window that it is in. Near
vectors stay near in most projections, so those with the most collisions are
verified by their exact distance.

Queries are dealt into blocks, too. Each task matches one block of queries with
one block of vectors; the nearest of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .frames import stored

PROJECTIONS = 128
#: A vector is verified if it is in this share of the windows ...
COLLISIONS = 0.8
#: ... which widen until this share of a block's vectors is verified.
VERIFIED = 0.2
#: Window widths, as shares of the typical distance between vectors.
WIDTHS = (0.6, 0.8, 1.0, 1.25, 1.6, 2.0, 3.0, 5.0)
#: Vectors and queries of a block, on average.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 1_000


def usable(vector: str) -> Column:
    """Vectors with finite components that are not all zero."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


class Index:
    """The sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 3) -> None:
        self.vectors = vectors
        self.projections = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
        # One contiguous array per projection, as windows are read along it.
        values = np.ascontiguousarray((vectors @ self.projections).T)
        self.order = np.argsort(values, axis=1, kind="stable")
        self.values = np.take_along_axis(values, self.order, axis=1)
        # The standard deviation of a projection is that of the vectors' length
        # around their mean; two vectors lie the square root of two farther apart.
        self.unit = float(np.sqrt(2 * vectors.var(axis=0).sum())) or 1.0

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Vectors that collide with the query often enough, ``least`` or more of
        them, or all vectors where no window is wide enough."""
        centres = query @ self.projections
        collisions = np.zeros(len(self.vectors), np.int16)
        low = high = None
        for width in WIDTHS:
            reach = width * self.unit
            new_low = [self.values[j].searchsorted(c - reach, "left") for j, c in enumerate(centres)]
            new_high = [self.values[j].searchsorted(c + reach, "right") for j, c in enumerate(centres)]
            for j in range(PROJECTIONS):
                column = self.order[j]
                if low is None:
                    collisions[column[new_low[j] : new_high[j]]] += 1
                else:
                    collisions[column[new_low[j] : low[j]]] += 1
                    collisions[column[high[j] : new_high[j]]] += 1
            low, high = new_low, new_high
            found = np.flatnonzero(collisions >= COLLISIONS * PROJECTIONS)
            if len(found) >= least:
                return found
        return np.arange(len(self.vectors))


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one block for each query of one block."""
    found = []
    # Vectors of another length than a query have no distance to it.
    for size, group in vectors.groupby(vectors["vector"].map(len)):
        asked = queries[queries["vector"].map(len) == size]
        if asked.empty:
            continue
        ids = group["id"].to_numpy()
        index = Index(np.stack(group["vector"].to_numpy()))
        least = max(10 * k, int(VERIFIED * len(ids)))
        for query_id, query in zip(asked["id"], asked["vector"]):
            near = index.candidates(query, least)
            near = near[ids[near] != query_id]
            score = np.sqrt(((index.vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id, rank, vec_id, score``.

    Both arguments have ``id`` and ``vector``. ``score`` is the exact Euclidean
    distance; ties go to the smaller id. A query's own id is no candidate.
    Vectors that are NULL or zero or have NULL or non-finite components take no
    part, neither do NULL ids. Repeated rows count once. Every vector is
    indexed; which of them are verified is approximate.
    """

    def clean(frame: DataFrame) -> DataFrame:
        chosen = frame.where(usable("vector") & F.col("id").isNotNull())
        return chosen.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")).distinct()

    vectors, queries = stored(clean(vectors), "vectors"), stored(clean(queries), "queries")
    blocks = max(1, round(vectors.count() / BLOCK_VECTORS))
    query_blocks = max(1, round(queries.count() / BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.withColumn("query_block", dealt(query_blocks)).withColumn("block", every(blocks))
    right = vectors.withColumn("block", dealt(blocks)).withColumn("query_block", every(query_blocks))
    found = (
        left.groupBy("query_block", "block")
        .cogroup(right.groupBy("query_block", "block"))
        .applyInPandas(lambda q, v: _search(q, v, k), "query_id long, vec_id long, score double")
    )
    # An id with several vectors counts with its nearest one.
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
