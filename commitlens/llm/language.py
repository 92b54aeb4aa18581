"""Language of texts by multinomial naive Bayes over hashed character n-grams.

A text is reduced to its letters in lower case, with one space between words.
Each run of one to four of these characters is hashed to one of ``BUCKETS``
features. Spark tasks count the features of labelled texts by language; the
smoothed logarithms of their shares form a matrix, which is broadcast. A text
gets the language under which its features are likeliest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import unused, without

#: Texts of each language that a model is trained on, about. They are counted
#: in tasks; only the counts of the features reach the driver.
MAX_TEXTS = 20_000
#: Features, a power of two.
BUCKETS = 1 << 15
#: Longest run of characters that makes a feature.
LONGEST = 4
#: Added to each count, so that features unseen in a language stay possible.
SMOOTHING = 0.1
#: Characters that are worked on at once.
SLICE = 1 << 19
#: The answer for texts that no language can be told of.
UNKNOWN = "und"

#: Odd multipliers that spread runs of characters over the features.
_STEP, _SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)
_SHIFT = np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    #: Logarithm of each language's share of the training texts.
    priors: np.ndarray
    #: Logarithm of each feature's share within each language, a row per feature.
    likelihoods: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def features(text: str) -> np.ndarray:
    """The hashed n-grams of a text; none if it has no letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.uint32)
    # One space stands for whatever separates two words.
    kept = letter | np.r_[True, letter[:-1]]
    codes = np.where(letter, codes, np.uint32(32))[kept]
    found, runs = [], np.zeros(len(codes), np.uint32)
    for size in range(1, LONGEST + 1):
        # Each run grows by the character that follows it.
        runs = runs[: len(codes) - size + 1] * _STEP + codes[size - 1 :]
        found.append((runs * _SPREAD) >> _SHIFT)
    return np.concatenate(found)


def _slices(text: str) -> Iterator[str]:
    """A very long text in parts, so that memory stays bounded. The few n-grams
    across two parts don't count."""
    for start in range(0, len(text), SLICE):
        yield text[start : start + SLICE]


def score(model: Model, text: str | None) -> tuple[str, float]:
    """The likeliest language of a text and its probability, from 0 to 1."""
    total, seen = model.priors.copy(), False
    for part in _slices(text or ""):
        counts = np.bincount(features(part), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        if len(used):
            total += counts[used].astype(float) @ model.likelihoods[used]
            seen = True
    if not seen or not model.languages:
        return UNKNOWN, 0.0
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _counted(texts: DataFrame) -> DataFrame:
    """``lang, bucket, n``: features of the texts of each language. Bucket -1
    counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                total[-1] += 1
                for part in _slices(text.as_py()):
                    total[:-1] += np.bincount(features(part), minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            columns = [pa.array([lang] * len(used), pa.string()), pa.array(np.where(used < BUCKETS, used, -1)), pa.array(total[used])]
            yield pa.record_batch(columns, ["lang", "bucket", "n"])

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    return counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def learn(documents: DataFrame, max_texts: int = MAX_TEXTS) -> Model:
    """Learn from ``documents`` (``doc_id``, ``text``, ``lang``).

    Of a language with more than ``max_texts`` texts about that many are used,
    picked by a hash of ``doc_id``. Rows with a NULL text or language are left
    out. Without any other rows the model knows no language.
    """
    known = documents.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    # One row per language, and one per language and feature.
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return Model((), np.zeros(0), np.zeros((BUCKETS, 0)))
    large = {lang: max_texts / n for lang, n in sizes.items() if n > max_texts}
    if large:
        share = F.create_map(*[F.lit(v) for pair in large.items() for v in pair])[F.col("lang")]
        known = known.where(F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000, F.lit(True)))
    counts = _counted(known).toPandas()
    languages = tuple(sorted(set(counts["lang"])))
    table = np.zeros((len(languages), BUCKETS + 1))
    table[pd.Categorical(counts["lang"], languages).codes, counts["bucket"]] = counts["n"]
    smoothed = table[:, :-1] + SMOOTHING
    priors = np.array([sizes[lang] for lang in languages], float)
    return Model(languages, np.log(priors / priors.sum()), np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.copy())


def with_language(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) for each whole text.

    Only ``text`` is looked at. NULL texts, texts without a letter, and all
    texts where the model knows no language get ``UNKNOWN`` and 0. Of equally
    likely languages the first by name wins. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([score(shared.value, t) for t in batch], columns=["lang", "score"])

    kept, found = without(documents, "lang_pred", "lang_score"), unused(documents, "_predicted")
    return documents.select(*kept, predict("text").alias(found)).select(
        *kept, F.col(f"{found}.lang").alias("lang_pred"), F.col(f"{found}.score").alias("lang_score")
    )
