"""The corpus operators over a folder of Parquet tables.

Each job takes the session and the folder. Tokenizer files are looked up in
the folder that the environment variable TOKENIZER_DIR names, which must exist
on every node.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    counts,
    filter_audit,
    infilling,
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    pages,
    quality,
    token_files,
    toxicity,
)
from .frames import shared_folder, table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and which one of it stays."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return counts.token_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where("id % 100 = 0"), k=10)


def mixed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their places in the stream that mixes the sources."""
    return mixing.mix(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and what the quality rules decide."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return quality.judge(documents, labels).select("doc_id", "stats.*", "base_failed", "rejected_by", "kept")


def is_held_out() -> F.Column:
    """Documents that train no model, so that they can test it: a third, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, and whether it reaches the threshold."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn(documents, labels.where(~is_held_out()))
    return toxicity.with_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files; return their places and check
    sums as read back from the files."""
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of 4096 tokens as possible."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those that name theirs."""
    documents = table(spark, folder, "documents")
    model = language.learn(documents.where(~is_held_out()))
    return language.with_language(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Check sums of every document's fill-in-the-middle text and of the text
    that is restored from it."""
    made = infilling.with_infilling(table(spark, folder, "documents").select("doc_id", "text"))
    return made.select("doc_id", "infilling.*").select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored("output", "form"), 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes from each source in every order of the filters."""
    return filter_audit.filter_audit(table(spark, folder, "documents"), table(spark, folder, "labels"))
