"""Token-id files: documents' ids in order, stored as compressed byte planes.

Ids are 32-bit integers whose high bytes hardly vary. Each block of
``BLOCK_IDS`` ids is transposed into four byte planes (all lowest bytes, then
all second bytes, ...), and zstandard compresses each plane on its own.

The files are a Parquet data set with one row per chunk of whole documents::

    part, chunk   place in the order of ids
    n_ids         ids in the chunk
    doc_ids, lengths   its documents and their numbers of ids
    plane_ends    index: where each compressed plane ends in ``planes``
    planes        the compressed planes, block after block

A reader that wants some documents reads the index columns alone first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .frames import filled
from .words import word_encoder

#: Ids of a block, the unit that is transposed.
BLOCK_IDS = 65_536
#: A chunk ends with the document that brings it to this many ids.
CHUNK_IDS = 1_000_000

_CHUNK = pa.schema(
    [
        ("part", pa.int32()),
        ("chunk", pa.int32()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("plane_ends", pa.list_(pa.int64())),
        ("planes", pa.binary()),
    ]
)
_CHUNK_SQL = (
    "part int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, plane_ends array<long>, planes binary"
)


def to_planes(ids: bytes) -> tuple[list[int], bytes]:
    """Compressed byte planes of 32-bit ids, and where each plane ends."""
    press, planes, ends, end = zstandard.ZstdCompressor(level=1), [], [], 0
    for start in range(0, len(ids), 4 * BLOCK_IDS):
        block = np.frombuffer(ids[start : start + 4 * BLOCK_IDS], np.uint8).reshape(-1, 4)
        for plane in np.ascontiguousarray(block.T):
            planes.append(press.compress(plane))
            end += len(planes[-1])
            ends.append(end)
    return ends, b"".join(planes)


def from_planes(ends: list[int], planes: bytes) -> bytes:
    """The ids that ``to_planes`` stored."""
    press = zstandard.ZstdDecompressor()
    parts = [np.frombuffer(press.decompress(planes[a:b]), np.uint8) for a, b in zip([0, *ends], ends)]
    return b"".join(np.stack(parts[i : i + 4], axis=1).tobytes() for i in range(0, len(parts), 4))


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode every text and write the ids to ``path`` in order of ``doc_id``.

    ``tokenizer`` is a file for ``WordEncoder``, readable on every node. Each
    document ends with ``end_id``. NULL texts are empty: they consist of the end
    id. NULL ids come first; repeated ids all stay, ordered by text. A document
    is never cut, so the longest one must fit in a task's memory.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk = TaskContext.get().partitionId(), 0
        encoder = word_encoder(tokenizer)
        doc_ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            ends, planes = to_planes(b"".join(texts))
            lengths = [len(t) // 4 for t in texts]
            values = (part, chunk, size // 4, doc_ids, lengths, ends, planes)
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, _CHUNK)], schema=_CHUNK)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids)
                if size >= 4 * CHUNK_IDS:
                    yield row()
                    doc_ids, texts, size, chunk = [], [], 0, chunk + 1
        if texts:
            yield row()

    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), filled("text").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, _CHUNK_SQL)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file set: ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of ids of all documents before; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.schema(_CHUNK_SQL).parquet(path)
    before = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("part_start"))
    starts = (
        chunks.select("part", "chunk", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("in_part"))
        .join(parts, "part")
        .select("part", "chunk", (F.col("part_start") + F.col("in_part")).alias("first"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, _, doc_ids, lengths, ends, planes = (c[row].as_py() for c in batch.columns)
                ids = from_planes(ends, planes)
                stops = np.cumsum(lengths)
                texts = [ids[4 * (b - n) : 4 * b] for b, n in zip(stops.tolist(), lengths)]
                yield pa.record_batch(
                    [
                        pa.array([batch["part"][row].as_py()] * len(texts), pa.int32()),
                        pa.array([batch["chunk"][row].as_py()] * len(texts), pa.int32()),
                        pa.array(doc_ids, pa.int64()),
                        pa.array(stops - np.array(lengths), pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["part", "chunk", "doc_id", "offset", "n_tokens", "ids"],
                )

    texts = chunks.drop("n_ids").mapInArrow(
        decode, "part int, chunk int, doc_id long, offset long, n_tokens long, ids binary"
    )
    return texts.join(starts, ["part", "chunk"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )
