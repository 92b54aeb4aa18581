"""Mix sources to target weights with a Pfair schedule.

Each source's texts are cut into blocks of equal volume. At a share ``w`` of the
stream, block ``j`` of a source is released at time ``j / w`` and due at
``(j + 1) / w``. Serving each block in the middle of its window keeps every
source within about one block of its weighted share at every moment (1.2 blocks
where a few weights differ much), so a training run that stops anywhere has seen
the sources in their target proportions.

Sources stand in a binary tree. At each node two branches share the stream, and
of two branches exactly one has a block due in each slot. So the slot of a block
follows from the shares on its way up the tree: it is a column, computed for all
blocks at once from the exact weights, however many sources there are.

Everything here is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .frames import without

#: Levels of the tree; they tell apart sources of any weight.
LEVELS = 45
#: Part of a window after which a block is served. It is not quite half, so that
#: blocks of two equal branches never meet.
SERVED = 0.5 - 1e-7


def tempered_weights(sizes: DataFrame, temperature: float = 0.7) -> DataFrame:
    """Target weights in proportion to size ** temperature: ``source, weight``.

    A temperature below 1 raises small sources against large ones.
    """
    return sizes.select("source", F.pow(F.greatest("size", F.lit(1)), F.lit(temperature)).alias("weight"))


def shares(weights: DataFrame) -> DataFrame:
    """Where each source stands in the tree: ``source, shares``.

    ``weights`` has one row per source (``source, weight``). ``shares`` has one
    entry per node above the source, the lowest first: the ``share`` that its
    branch has of the node, and whether it is the ``second`` branch.
    """
    # One small row per source. Its place between 0 and 1 is the middle of its
    # weight; a trace of its rank keeps the lightest sources apart.
    all_sources = Window.partitionBy(F.lit(0))
    ordered = all_sources.orderBy(F.desc("weight"), "source")
    upto = F.sum("weight").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    place = (upto - F.col("weight") / 2) / F.sum("weight").over(all_sources)
    rank = (F.row_number().over(ordered) - 0.5) / F.count("*").over(all_sources)
    placed = weights.withColumn("place", place * (1 - 2.0**-20) + rank * 2.0**-20)
    branches = placed.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS)))).withColumn(
        "branch", F.floor(F.col("place") * F.pow(F.lit(2.0), "level"))
    )
    branch = Window.partitionBy("level", "branch")
    node = Window.partitionBy("level", F.floor(F.col("branch") / 2))
    split = F.count("*").over(branch) < F.count("*").over(node)
    share = F.sum("weight").over(branch) / F.sum("weight").over(node)
    steps = branches.select("source", "level", split.alias("split"), share.alias("share"), (F.col("branch") % 2 == 1).alias("second"))
    step = F.when(F.col("split"), F.struct((-F.col("level")).alias("height"), "share", "second"))
    return steps.groupBy("source").agg(F.array_sort(F.collect_list(step)).alias("shares"))


def slot(block: Column, shares: Column) -> Column:
    """The time slot of a source's block, both counted from 0."""
    return F.aggregate(
        shares,
        block.cast("long"),
        lambda nth, step: F.when(step["second"], F.floor((nth + (1 - SERVED)) / step["share"])).otherwise(
            F.ceil((nth + SERVED) / step["share"]) - 1
        ),
    )


def mix(
    documents: DataFrame,
    weights: DataFrame | None = None,
    block_chars: int = 32_768,
    rows_per_part: int = 2_000,
    seed: int = 17,
) -> DataFrame:
    """Place every document in the weighted stream.

    ``documents`` has ``doc_id``, ``text`` and ``source``; every row stays,
    exactly once. ``weights`` (``source, weight``) defaults to
    ``tempered_weights`` of the sources' sizes; sources it does not name, or
    gives no positive weight, get the smallest weight it has. Adds
    ``mix_slot`` (the time slot of the document's block) and ``mix_offset``
    (characters of the source before the document); read in the order of
    (mix_slot, mix_offset), the texts form the mixed stream.

    Once a source is used up its slots stay empty and the others keep their
    mutual proportions. A NULL source is a source of its own; NULL and empty
    texts take the place of one character, and a very long text that of all its
    blocks. Columns called ``mix_slot`` or ``mix_offset`` are replaced. The order within a source is
    random but reproducible; a source of any size is numbered in parts of
    about ``rows_per_part`` rows, whose totals are added up separately.
    """
    parts = max(1, documents.count() // rows_per_part)
    mark = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("~"))
    volume = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id")
    keyed = documents.select(
        F.struct(*without(documents)).alias("_document"),
        mark("source").alias("_source"),
        volume.alias("_volume"),
        order.alias("_order"),
        F.pmod(order, F.lit(parts)).alias("_part"),
    )

    totals = keyed.groupBy("_source", "_part").agg(F.sum("_volume").alias("_total"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_source", "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")
    )

    sizes = totals.groupBy(F.col("_source").alias("source")).agg(F.sum("_total").alias("size"))
    if weights is None:
        target = tempered_weights(sizes)
    else:
        given = weights.where("weight > 0").groupBy(mark("source").alias("source")).agg(F.sum("weight").alias("weight"))
        least = given.agg(F.coalesce(F.min("weight"), F.lit(1.0)).alias("least"))
        target = sizes.join(given, "source", "left").join(F.broadcast(least)).select(
            "source", F.coalesce("weight", "least").alias("weight")
        )
    starts = starts.join(shares(target).withColumnRenamed("source", "_source"), "_source")
    before = Window.partitionBy("_source", "_part").orderBy("_order", "_document.doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.col("_start") + F.coalesce(F.sum("_volume").over(before), F.lit(0))
    # One row per part of a source, so a large source is no large group here.
    placed = keyed.join(starts, ["_source", "_part"]).withColumn("mix_offset", offset)
    return placed.select(
        *[F.col(f"_document.`{c}`") for c in documents.columns if c.lower() not in ("mix_slot", "mix_offset")],
        slot(F.floor(F.col("mix_offset") / block_chars), F.col("shares")).alias("mix_slot"),
        "mix_offset",
    )
