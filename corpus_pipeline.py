"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the
folder with the other tables. ``run`` writes what each stage returns and reads
it again, so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm import mixing, near_duplicates, packing, quality, toxicity
from commitlens.llm.frames import shielded, stored, table
from commitlens.llm.jobs import is_held_out, tokenizer_file

TOXIC_FROM = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or a learnt quality rule."""
    labels = table(spark, folder, "labels")
    return shielded(docs, lambda d: quality.judge(d, labels).where("kept"), ("doc_id", "text"))


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model finds toxic."""
    model = toxicity.learn(table(spark, folder, "documents"), table(spark, folder, "labels").where(~is_held_out()))
    return shielded(docs, lambda d: toxicity.with_toxicity(d, model).where(F.col("toxicity") < TOXIC_FROM), ("text",))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return shielded(docs, near_duplicates.without_duplicates, ("doc_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in the order that serves the sources by their weights."""
    return shielded(docs, lambda d: mixing.mix(d).orderBy("mix_slot", "mix_offset"), ("doc_id", "text", "source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences of 4096 tokens, numbered in the
    order that the documents were written in."""
    ordered = packing.in_stretches(docs.select("doc_id", "text"))
    return packing.pack_documents(ordered, tokenizer_file("word_bpe_49k.json")).drop("stretch")


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
