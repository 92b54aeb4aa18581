"""Token counts of whole texts, without making token ids.

A byte-level BPE tokenizer splits a text into pre-tokens before it looks for
pieces, and never joins what a single space between two visible characters
separates. A text therefore has as many tokens as its words have pieces:

1. count how often each word occurs in the corpus;
2. let the tokenizers library count the pieces of each distinct word, once;
3. join the piece counts to the word frequencies of each document and sum.

Natural text repeats few words very often. Those that make up more than a
millionth of the corpus, so a million words at most, are looked up within the
tasks; only the rare words of each document take part in the shuffled join,
where none of them can be a hot key.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import filled, stored

#: Words with more than this share of all occurrences are looked up in tasks.
COMMON_SHARE = 1e-6
#: Distinct words a task gathers before it passes their counts on.
GATHERED = 400_000

_LOOSE = re.compile(r"\s |^ | \s| $")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def split_words(text: str) -> list[str]:
    """Cut a text at single spaces between visible characters.

    A word stands for itself with the space before it. The first word of a
    text has none, which a space in front of it marks. Other white space stays
    inside the words.
    """
    words = _SINGLE_SPACE.split(text) if _LOOSE.search(text) else text.split(" ")
    words[0] = " " + words[0]
    return words


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            seen.update(split_words(text.as_py()))
            if len(seen) > GATHERED:
                yield rows()
                seen.clear()
    yield rows()


def count_pieces(words: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``pieces``, the tokens of each word, to ``word, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(tokenizer)
        model.no_truncation()
        model.no_padding()
        for batch in batches:
            texts = [w[1:] if w[0] == " " else " " + w for w in batch["word"].to_pylist()]
            found = model.encode_batch_fast(texts, add_special_tokens=False)
            yield batch.append_column("pieces", pa.array([len(e) for e in found], pa.int64()))

    return words.mapInArrow(count, "word string, n long, pieces long")


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library, readable on every node. Counts equal the library's own, without
    added special tokens; a special token's string inside a text counts as
    that token. ``over_limit`` tells whether a text has more than ``limit``
    tokens. There is one row per row of ``documents``, repeated or not; a NULL
    text is empty and has no tokens.
    """
    texts = documents.select("doc_id", filled("text").alias("text"))
    words = texts.select("text").mapInArrow(_frequencies, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    pieces = stored(count_pieces(words, tokenizer), "pieces")
    total = pieces.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") > total * COMMON_SHARE
    common = {row["word"]: row["pieces"] for row in pieces.where(is_common).select("word", "pieces").toLocalIterator()}
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with what the common words of a text add up to, which also has
        the facts about the document, then one for each rare word."""
        known = shared.value
        for batch in batches:
            rows, words, counts, ids, sizes = [], [], [], [], []
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                at, tokens = len(rows), 0
                rows.append(row)
                words.append(None)
                counts.append(0)
                ids.append(doc_id)
                sizes.append(len(text.encode()))
                for word, n in Counter(split_words(text)).items():
                    each = known.get(word)
                    if each is None:
                        rows.append(row)
                        words.append(word)
                        counts.append(n)
                    else:
                        tokens += n * each
                counts[at] = tokens
                ids.extend([None] * (len(rows) - len(ids)))
                sizes.extend([None] * (len(rows) - len(sizes)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [pa.array(v, k) for v, k in zip((rows, words, counts, ids, sizes), kinds)],
                ["row", "word", "n", "doc_id", "n_bytes"],
            )

    parts = texts.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        look_up, "row long, word string, n long, doc_id long, n_bytes long"
    )
    # No word starts with two spaces and a number: such a key spreads the rows
    # that look for no word over all partitions.
    parts = parts.withColumn("word", F.coalesce("word", F.concat(F.lit("  "), F.col("row").cast("string"))))
    rare = pieces.where(~is_common).select("word", "pieces")
    return (
        parts.join(rare, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"),
        )
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
