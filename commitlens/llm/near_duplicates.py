"""Near-duplicate classes of texts by Order MinHash.

Texts are compared by their runs of five words (shingles). Two texts are near
duplicates if aligning them leaves at least 80 % of their shingles in common.

1. Exact copies fold into one row per distinct text.
2. Order MinHash sketches each text many times. A sketch hashes all shingles,
   each labelled with its occurrence number, takes the two smallest and keeps
   them in text order. Texts that share content in the same order share
   sketches; the same words in another order do not.
3. Texts that agree in two neighbouring sketches fall into one bucket. In each
   bucket every text is first compared with the bucket's leader only. That links
   most near duplicates with no more pairs than a bucket has texts.
4. Where a bucket still holds texts that no links connect, all of them are
   compared. So any two texts that share a bucket are linked or were compared.
5. A banded alignment verifies each pair that has enough shingles in common.
   Verified pairs are links; linked texts form one class.

A large family of edited copies has millions of pairs, most of them not alike
enough. So step 4 never writes pairs down: the texts of a bucket travel to one
task, which compares them and returns only links. A bucket too large for that is
dealt into parts, and each two parts meet in a task of their own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected
from .frames import filled, stored

WORDS = 5
SIMILARITY = 0.8
#: Sketches of a text, and so buckets it falls into. A pair of similarity 0.8
#: shares no bucket in about 1 of 7000 cases, one of 0.9 in 1 of 10 million.
SKETCHES = 24
#: A power of two above the places of a text's buckets.
PLACES = 32
#: Characters, or shingles of one text, that are worked on at once.
SLICE = 1 << 20
#: Texts of a group whose pairs with leaders are compared together.
GROUP = 512
#: Characters of a part of a bucket; two parts are compared at once.
PART = 4 << 20

_SEEDS = np.random.default_rng(20).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = np.random.default_rng(21).integers(1, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(texts: list[str]) -> Iterator[np.ndarray]:
    """Occurrence-labelled shingle hashes of each text, in text order.

    Letter case, full stops and commas make no difference. A text of fewer than
    five words is one shingle; a text without words has none.
    """
    start, size = 0, 0
    for n, text in enumerate(texts):
        size += len(text)
        if size > SLICE:
            yield from _shingles(texts[start : n + 1])
            start, size = n + 1, 0
    yield from _shingles(texts[start:])


def _shingles(texts: list[str]) -> list[np.ndarray]:
    split = [t.lower().replace(".", " ").replace(",", " ").split() for t in texts]
    words = np.array([w for ws in split for w in ws], object)
    codes, distinct = pd.factorize(words)
    hashes = pd.util.hash_array(np.asarray(distinct, object), categorize=False)[codes] if len(words) else np.zeros(0, np.uint64)
    found, at = [], 0
    for ws in split:
        own, at = hashes[at : at + len(ws)], at + len(ws)
        width = min(WORDS, len(own))
        if not width:
            found.append(own)
            continue
        runs = np.zeros(len(own) - width + 1, np.uint64)
        for i in range(width):
            runs += own[i : i + len(runs)] * _STEPS[i]
        runs = _mix(runs)
        order = np.argsort(runs, kind="stable")
        new = np.r_[True, runs[order[1:]] != runs[order[:-1]]]
        if not new.all():
            starts = np.flatnonzero(new)
            nth = np.arange(len(runs)) - np.repeat(starts, np.diff(np.r_[starts, len(runs)]))
            runs[order] += nth.astype(np.uint64) * _SEEDS[0]
        found.append(runs)
    return found


def _ranks(labelled: np.ndarray) -> np.ndarray:
    """The rank of each shingle in each sketch; shingles may have a column each."""
    ranks = labelled * _SEEDS
    ranks ^= ranks >> np.uint64(32)
    return ranks * _STEPS[0]


def buckets(labelled: np.ndarray) -> np.ndarray:
    """The buckets of a text: one hash for each two neighbouring sketches.

    Two texts can only share a bucket that has the same place in both arrays. A
    bucket's lowest bits are its place.
    """
    columns, least, start = np.arange(SKETCHES), [], 0
    for part in np.array_split(labelled, -(-len(labelled) // (SLICE // SKETCHES))):
        ranks = _ranks(part[:, None])
        first = ranks.argmin(axis=0)
        ranks[first, columns] = np.uint64(2**64 - 1)
        least += [first + start, ranks.argmin(axis=0) + start]
        start += len(part)
    places = np.array(least)
    if len(places) > 2:  # the least two of a very long text are among those of its parts
        places = np.take_along_axis(places, _ranks(labelled[places]).argsort(axis=0), axis=0)
    before, after = labelled[places[:2].min(axis=0)], labelled[places[:2].max(axis=0)]
    sketches = _mix(before * _STEPS[1] + after * _STEPS[2] + _SEEDS)
    found = _mix(sketches * _STEPS[3] + np.roll(sketches, 1))
    return found & ~np.uint64(PLACES - 1) | columns.astype(np.uint64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of labelled shingles that an alignment of two texts has in common.

    Shingles may only match within the band of shifts that texts of at least
    ``least`` similarity can have. The longest common subsequence is that of
    positions in ``b``, which rise as those in ``a`` do. Returns 0 as soon as
    ``least`` is out of reach.
    """
    total = len(a) + len(b)
    need = least * total / (1 + least)
    if not total or min(len(a), len(b)) < need - 1e-9:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= total - 2 * need + 1
    at_a, at_b = at_a[near], at_b[near]
    if len(at_a) < need - 1e-9:
        return 0.0
    positions = at_b[np.argsort(at_a)]
    common = len(positions)
    if (np.diff(positions) < 0).any():
        tails: list[int] = []
        for p in positions.tolist():
            i = bisect_left(tails, p)
            tails[i : i + 1] = [p]
        common = len(tails)
    return common / (total - common)


def _sketched(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """``id, size, buckets`` for the ``distinct`` ids of texts; no buckets without words."""

    def sketch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [buckets(s).view(np.int64) if len(s) else [] for s in shingles(texts)]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.record_batch([batch["id"], sizes, pa.array(found, pa.list_(pa.int64()))], ["id", "size", "buckets"])

    # Buckets take less room in a shuffle than the texts do.
    return texts.mapInArrow(sketch_all, "id long, size long, buckets array<long>").join(distinct, "id", "left_semi")


def similar_to(own: np.ndarray, others: list[np.ndarray]) -> list[bool]:
    """Which of the other texts are near duplicates of a text, by their shingles."""
    if not len(own):
        return [False] * len(others)
    # Counting common shingles is quick and rules most partners out.
    known, joined = np.sort(own), np.concatenate([*others, own[:0]])
    common = np.r_[0, np.cumsum(known[np.minimum(np.searchsorted(known, joined), len(known) - 1)] == joined)]
    ends = np.cumsum([0, *map(len, others)])
    shared = common[ends[1:]] - common[ends[:-1]]
    return [
        bool(n >= SIMILARITY * (len(own) + len(other)) / (1 + SIMILARITY) - 1e-9) and aligned_similarity(own, other) >= SIMILARITY
        for n, other in zip(shared, others)
    ]


def _among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is among ``ids``.

    One bit an id says whether it is, so a join with the result shuffles no others.
    """
    word, bit = F.expr("id div 64"), F.expr("cast(id % 64 as int)")
    flags = ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("flag"))
    flags = flags.groupBy("word").agg(F.bit_or("flag").alias("flags"))
    return rows.join(F.broadcast(flags), word == F.col("word")).where(F.getbit("flags", bit) == 1).select(*rows.columns)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``similar`` to distinct pairs ``a, b`` of text ids."""

    def compare_all(rows: list[tuple[int, list[int], str]]) -> pa.RecordBatch:
        distinct = {own: text for own, _, text in rows}
        found = dict(zip(distinct, shingles(list(distinct.values()))))
        left = [own for own, partners, _ in rows for _ in partners]
        right = [other for _, partners, _ in rows for other in partners]
        similar = [near for own, partners, _ in rows if partners for near in similar_to(found[own], [found[p] for p in partners])]
        return pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64()), pa.array(similar, pa.bool_())], ["a", "b", "similar"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, block = [], None
        for batch in batches:
            for own_block, *row in zip(*(batch[c].to_pylist() for c in ("block", "id", "partners", "text"))):
                # Small blocks are compared several at a time.
                if own_block != block and len(waiting) >= GROUP:
                    yield compare_all(waiting)
                    waiting = []
                block = own_block
                waiting.append(row)
        if waiting:
            yield compare_all(waiting)

    pairs = stored(pairs, "pairs")
    groups = pairs.select(F.explode(F.array("a", "b"))).distinct().count() // GROUP + 1
    group = lambda c: F.pmod(F.xxhash64(c), F.lit(groups))
    block = (F.least(group("a"), group("b")) * groups + F.greatest(group("a"), group("b"))).alias("block")
    members = pairs.select(block, F.col("a").alias("id"), F.col("b").alias("partner")).union(
        pairs.select(block, "b", F.lit(None).cast("long"))
    )
    # A block has at most two groups, so lists and blocks are bounded.
    rows = members.groupBy("block", "id").agg(F.collect_list("partner").alias("partners"))
    partners = stored(rows, "partners")
    ordered = partners.join(_among(texts, partners), "id").select("block", "id", "partners", "text").repartition("block").sortWithinPartitions("block")
    return ordered.mapInArrow(compare, "a long, b long, similar boolean")


def _shared(sketched: DataFrame) -> DataFrame:
    """``bucket, id, size, leader`` for each text in each bucket that holds others too.

    Most buckets hold one text only, and are shuffled no more than once.
    """
    placed = sketched.select(F.explode("buckets").alias("bucket"), "id", "size")
    # The leader is random, but mostly the same in all buckets of a text.
    rank = F.struct(F.xxhash64("id"), "id")
    leaders = placed.groupBy("bucket").agg(F.min(rank)["id"].alias("leader"), F.count("*").alias("n")).where("n > 1")
    return placed.join(stored(leaders.drop("n"), "leaders"), "bucket")


def _led(shared: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of every text with the leader of each of its buckets."""
    return shared.where("id != leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _mixed(shared: DataFrame, root: DataFrame) -> DataFrame:
    """The members of buckets that hold several components.

    Of buckets with the same members, only the one with the first place is left.
    Returns ``bucket, id, root``, whether the component ``is_largest`` in its
    bucket, and in how many ``parts`` the bucket is compared.
    """
    members = shared.join(root, "id", "left").select("bucket", "id", "size", F.coalesce("root", "id").alias("root"))
    same = [F.bit_xor(F.xxhash64(F.lit(n), "id")).alias(f"same_{n}") for n in (0, 1)]
    held = members.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("size").alias("size"), *same)
    both = [F.bit_xor(c).alias(c) for c in ("same_0", "same_1")]
    mixed = (
        held.groupBy("bucket")
        .agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("n"), F.sum("size").alias("total"), *both)
        .where("n > 1")
        .groupBy("same_0", "same_1", "largest", "total")
        .agg(F.min_by("bucket", F.pmod("bucket", F.lit(PLACES))).alias("bucket"))
        .select("bucket", "largest", F.ceil((F.col("total") + 1) / PART).alias("parts"))
    )
    return members.join(mixed, "bucket").select("bucket", "id", "root", (F.col("root") == F.col("largest")).alias("is_largest"), "parts")


def links_between(bucket: int, members: list[dict]) -> list[tuple[int, int]]:
    """Near duplicates of different components among the members of a bucket.

    Each member has ``id, root, is_largest, part, buckets, text``. Members of two
    parts are compared across them only. Texts that share several buckets are
    compared in the first of these.
    """
    found = list(shingles([m["text"] for m in members]))
    ids, roots, largest, parts = (np.array([m[c] for m in members]) for c in ("id", "root", "is_largest", "part"))
    places, lengths = np.array([m["buckets"] for m in members]), np.array([len(f) for f in found])
    here, across = int((places[0] == bucket).argmax()), len(set(parts.tolist())) > 1
    links = []
    for n in np.flatnonzero(~largest):
        due = (roots != roots[n]) & (largest | (ids < ids[n]))
        due &= np.minimum(lengths, lengths[n]) >= SIMILARITY * np.maximum(lengths, lengths[n]) - 1e-9
        if across:
            due &= parts != parts[n]
        others = np.flatnonzero(due)
        others = others[(places[others] == places[n]).argmax(axis=1) == here]
        near = similar_to(found[n], [found[o] for o in others])
        links += [(int(ids[n]), int(ids[o])) for o, is_near in zip(others, near) if is_near]
    return links


def _linked_apart(shared: DataFrame, sketched: DataFrame, root: DataFrame, texts: DataFrame) -> DataFrame:
    """All near duplicates ``a, b`` that share a bucket but not a component."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (bucket, low, high), members in groupby(rows, itemgetter("bucket", "low", "high")):
            members = list(members)
            # Members of one part are compared where that part meets itself.
            if low == high or len({m["part"] for m in members}) > 1:
                links = links_between(bucket, members)
                yield pa.record_batch([pa.array([p[i] for p in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    mixed = stored(_mixed(shared, root), "mixed")
    concerned = stored(mixed.select("id").distinct(), "concerned")
    known = _among(texts, concerned).join(_among(sketched.select("id", "buckets"), concerned), "id")
    part = F.pmod(F.xxhash64("id"), "parts")
    met = mixed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = met.select(
        "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "root", "is_largest", "part"
    )
    key = ("bucket", "low", "high")
    return known.join(blocks, "id").repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long")


def _components(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """``id, root`` of all texts that have near duplicates."""
    sketched = stored(_sketched(texts, distinct), "sketches")
    shared = stored(_shared(sketched), "shared")
    led = stored(_verified(_led(shared), texts).where("similar"), "verified")
    root = stored(connected(led), "components")
    found = stored(_linked_apart(shared, sketched, root, texts), "verified")
    return connected(found.union(root.select("id", "root")))


def _numbered(documents: DataFrame) -> DataFrame:
    """The documents with a number ``_row`` for each row.

    They are stored, as Spark may number the rows of a file differently each
    time it reads them.
    """
    return stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _classes(numbered: DataFrame) -> DataFrame:
    """``row, doc_id, best``: the kept row of the class of every row."""
    texts = numbered.select(F.col("_row").alias("id"), filled("text").alias("text"))
    key = F.struct(F.xxhash64(filled("text")), F.xxhash64(F.lit(1), filled("text"))).alias("key")
    rows = numbered.select("doc_id", key, F.col("_row").alias("row"))
    # Of equal texts, the one with the smallest id stands for all.
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    folded = stored(rows.groupBy("key").agg(F.min(first).alias("first")), "distinct")
    root = _components(texts, folded.select(F.col("first.row").alias("id")))
    named = folded.join(root.withColumnRenamed("id", "_id"), F.col("first.row") == F.col("_id"), "left").select(
        "key", "first", F.coalesce("root", "first.row").alias("root")
    )
    best = named.groupBy("root").agg(F.min("first").alias("best"))
    classes = named.join(best, "root").select("key", "best")
    return rows.join(classes, "key").select("row", "doc_id", "best")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The class of every document: ``doc_id, class_id, is_kept``.

    There is one row per row of ``documents``. ``class_id`` is the smallest
    ``doc_id`` of the class, NULL only where all of them are; ``is_kept`` marks
    exactly one row of each class, one with that id. Texts are in one class if
    they are equal or linked by near duplicates. NULL texts are empty, and
    empty texts form a class like any other.
    """
    return _classes(_numbered(documents.select("doc_id", "text"))).select(
        "doc_id", F.col("best.doc_id").alias("class_id"), (F.col("row") == F.col("best.row")).alias("is_kept")
    )


def without_duplicates(documents: DataFrame) -> DataFrame:
    """The one row of each near-duplicate class that ``near_duplicates`` keeps."""
    numbered = _numbered(documents)
    kept = _classes(numbered).where(F.col("row") == F.col("best.row")).select(F.col("row").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").drop("_row")
