"""Pack documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared lengths, which is what attention within documents costs). Pieces
are placed in order of falling length. Of the open sequences that can take a
piece under every constraint, the one whose residual capacities then have the
smallest weighted norm gets it; where none can, a new sequence opens.

Pieces are dealt at random into groups of about ``GROUP`` and each group is
packed by itself, so packing scales out while each group has enough short
pieces to fill the gaps that long ones leave.

Where documents come in an order that training should follow, each group is a
stretch of that order instead, and the sequences are numbered by stretch.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .frames import filled, stored
from .words import word_encoder

#: Pieces that are packed together.
GROUP = 16_384
#: Documents of one stretch, where their order counts.
STRETCH = 1_024
#: Weights of tokens, documents and attention cost in the residual norm.
WEIGHTS = (1.0, 0.001, 0.01)


def cut_documents(documents: DataFrame, tokenizer: str, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Pieces of all documents: ``doc_id, piece, start, length, ids_crc32``.

    Each text becomes its ids (see ``WordEncoder`` for ``tokenizer``) and
    ``end_id``; a NULL text is empty. Only documents of more than
    ``max_tokens`` are cut, into pieces of that length; the last may be
    shorter. Every row of ``documents`` gives pieces of its own. A column
    ``stretch`` is carried along.
    """
    end, most = np.array([end_id], "<u4").tobytes(), 4 * max_tokens
    carried = [c for c in ("stretch",) if c in documents.columns]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            pieces, rows = [], []
            for row, (doc_id, ids) in enumerate(zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))):
                ids += end
                for n, at in enumerate(range(0, len(ids), most)):
                    piece = ids[at : at + most]
                    pieces.append((doc_id, n, at // 4, len(piece) // 4, zlib.crc32(piece)))
                    rows.append(row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            columns = zip(*pieces) if pieces else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            own = [batch[c].take(pa.array(rows, pa.int64())) for c in carried]
            yield pa.record_batch([*(pa.array(c, k) for c, k in zip(columns, kinds)), *own], names + carried)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), filled("text").alias("text"), *carried)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return texts.mapInArrow(cut, ", ".join([schema, *(f"{c} long" for c in carried)]))


def best_fit(
    lengths: np.ndarray, max_tokens: int, max_documents: int, max_attention: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must fall.

    A piece that alone exceeds the attention capacity gets a sequence of its own.
    """
    most = np.array([max_tokens, max_documents, max_attention], float)
    weights = np.array(WEIGHTS)
    free = np.zeros((3, len(lengths)))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = np.zeros(len(lengths), np.int64)  # numbers of the sequences that can still take a piece
    n_open = count = 0
    least = lengths[-1] if len(lengths) else 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1, length * length]) / most
        left = free[:, :n_open] - need[:, None]
        fits = (left > -1e-12).all(axis=0)
        if fits.any():
            at = int(np.where(fits, weights @ (left * left), np.inf).argmin())
            free[:, at] = left[:, at]
        else:
            at, n_open = n_open, n_open + 1
            free[:, at] = 1 - need
            opened[at] = count
            count += 1
        sequence[i] = opened[at]
        offset[i] = round((1 - free[0, at]) * max_tokens) - length
        # No later piece is shorter than the last one: drop sequences it doesn't fit.
        if free[0, at] * max_tokens < least - 0.5 or free[1, at] * max_documents < 0.5:
            n_open -= 1
            free[:, at], opened[at] = free[:, n_open], opened[n_open]
    return sequence, offset


def pack(
    pieces: DataFrame, max_tokens: int = 4096, max_documents: int | None = None, max_attention: int | None = None
) -> DataFrame:
    """Give every piece a place: adds ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``max_tokens``).
    Offsets within a sequence run from 0 without gaps. By default only the
    tokens limit a sequence; lower ``max_documents`` or ``max_attention`` to
    bound its number of documents or its sum of squared lengths as well.

    If there is a column ``stretch``, pieces of one stretch are packed together
    and sequence ids rise with it; within a stretch their order is random.
    """
    in_order = "stretch" in pieces.columns
    max_documents, max_attention = max_documents or max_tokens, max_attention or max_tokens**2
    groups = 1 if in_order else max(1, round(pieces.count() / GROUP))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = best_fit(group["length"].to_numpy(), max_tokens, max_documents, max_attention)
        if in_order:
            # Long pieces are placed first; they must not come first in training.
            sequence = np.random.default_rng(len(group)).permutation(sequence.max() + 1)[sequence]
        return group.assign(sequence_id=(group["_group"].to_numpy() << 32) + sequence, offset=offset).drop(columns="_group")

    row = F.xxhash64("doc_id", "piece", F.monotonically_increasing_id())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("_group", F.col("stretch") if in_order else F.pmod(row, F.lit(groups)))
        .groupBy("_group")
        .applyInPandas(place, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(documents: DataFrame, tokenizer: str, max_tokens: int = 4096) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``max_tokens``."""
    return pack(stored(cut_documents(documents, tokenizer, max_tokens), "pieces"), max_tokens)


def in_stretches(documents: DataFrame) -> DataFrame:
    """Add ``stretch``: which run of ``STRETCH`` documents each one is in.

    ``documents`` must be read from Parquet files; their order is that in which
    they were written.
    """
    place = documents.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    # One row per file, so the window is small.
    # From 100,000 files on, names no longer sort as their numbers do.
    number = F.regexp_extract("_file", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy(number, "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = place.groupBy("_file").agg(F.count("*").alias("_rows"))
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    stretch = F.floor((F.col("_start") + F.col("_index")) / STRETCH).cast("long")
    return place.join(starts, "_file").select(*documents.columns, stretch.alias("stretch"))
