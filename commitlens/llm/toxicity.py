"""Toxicity by compression distance.

Two zstandard dictionaries are trained from labelled texts. The ordinary one
holds common words of ordinary text. The toxic one holds the same and, in
addition, the word beginnings that cover toxic texts best and ordinary texts
hardly ever. Each word of a text is a window: the bytes that it takes less with
the toxic dictionary than with the ordinary one tell how much toxic text
explains it. Calibrated weights turn the counts of such savings into a score.

The first letters of a word are written as capitals and the others as small
letters, so a beginning matches only where a word begins.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import filled

#: Labelled texts of each class that a model is trained on, at most.
MAX_TOXIC, MAX_ORDINARY = 3_000, 6_000
#: The beginning of a word is this many letters, written as capitals.
CAPITALS = 4
#: A toxic beginning must occur in so many toxic training texts, in this share of them, ...
MIN_TEXTS, MIN_SHARE = 5, 0.01
#: ... and so many times as often in them as in ordinary ones.
CONTRAST = 5
#: Toxic beginnings that a toxic training text should hold.
COVER = 3
#: Words of each toxic beginning that the dictionary holds.
FORMS = 4
#: Savings of up to so many bytes have a threshold and weight of their own.
LEVELS = 5
ORDINARY_BYTES = 4_000
#: Windows remembered per Python worker.
REMEMBERED = 200_000


def _windows(text: str) -> list[str]:
    """The words, each with its first letters as capitals."""
    words = text.lower().replace(".", " ").replace(",", " ").split()
    return [w[:CAPITALS].upper() + w[CAPITALS:] for w in words]


@dataclass(frozen=True)
class Model:
    toxic: bytes
    ordinary: bytes
    #: Of the intercept and the features of ``Scorer.features``.
    weights: tuple[float, ...]


class Scorer(dict):
    """Remembers the bytes that the toxic dictionary saves on each window."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        super().__init__()
        # The tables must be large enough to index the whole dictionaries.
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=4,
            window_log=17,
            hash_log=15,
            chain_log=16,
            search_log=8,
            write_content_size=0,
            write_dict_id=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )

        def length_with(content: bytes):
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            press = zstandard.ZstdCompressor(dict_data=trained, compression_params=parameters).compress
            return lambda window: len(press(window))

        self._toxic, self._ordinary = length_with(toxic), length_with(ordinary)
        # zstandard doesn't look for matches in the last bytes of its input, so
        # a stretch of ordinary text follows each window.
        start = ordinary.find(b" ", len(ordinary) // 4)
        self._after = ordinary[start : start + 24]

    def __missing__(self, window: str) -> int:
        data = b" " + window.encode() + self._after
        saved = self[window] = self._ordinary(data) - self._toxic(data)
        return saved

    def features(self, text: str) -> tuple[float, ...]:
        """How many windows save 1, 2, ... bytes or more than ``LEVELS``, and how many there are."""
        if len(self) > REMEMBERED:
            self.clear()
        windows = _windows(text)
        counts = [0] * (LEVELS + 1)
        for saved, n in Counter(map(self.__getitem__, windows)).items():
            if saved > 0:
                counts[min(saved - 1, LEVELS)] += n
        return tuple(np.log1p([*counts, len(windows)]))


@lru_cache(maxsize=1)
def _scorer(toxic: bytes, ordinary: bytes) -> Scorer:
    return Scorer(toxic, ordinary)


def score_texts(model: Model, texts: list[str]) -> np.ndarray:
    """Toxicity from 0 to 1 of each text."""
    found = np.array([_scorer(model.toxic, model.ordinary).features(t) for t in texts]).reshape(-1, LEVELS + 2)
    return 1 / (1 + np.exp(-(model.weights[0] + found @ np.array(model.weights[1:]))))


def toxic_words(toxic: list[set[str]], ordinary: list[set[str]]) -> list[str]:
    """Words for the toxic dictionary, the most telling ones last.

    Both arguments have the windows of each text. Labels may be wrong at times,
    so a word's beginning need not be absent from ordinary texts, but must be
    ``CONTRAST`` times as frequent in toxic ones. Its most frequent forms go
    into the dictionary.
    """
    counted = [Counter(b for windows in kind for b in {w[:CAPITALS] for w in windows}) for kind in (toxic, ordinary)]
    least = max(MIN_TEXTS, MIN_SHARE * len(toxic))
    allowed = len(ordinary) / len(toxic) / CONTRAST
    telling = {b for b, n in counted[0].items() if n >= least and counted[1][b] + 1 <= allowed * n}
    # Copies of one toxic text share rare words that say nothing: take the
    # beginnings that still cover most texts, until each text has enough.
    starts = [{w[:CAPITALS] for w in windows} & telling for windows in toxic]
    members = {b: np.array([b in own for own in starts]) for b in sorted(telling)}
    need, order = np.full(len(toxic), COVER), []
    while members:
        best = max(members, key=lambda b: int((members[b] & (need > 0)).sum()))
        covered = members.pop(best) & (need > 0)
        if covered.sum() < least:
            break
        order.append(best)
        need[covered] -= 1
    forms: dict[str, Counter[str]] = defaultdict(Counter)
    for windows in toxic:
        for window in windows:
            if window[:CAPITALS] in order:
                forms[window[:CAPITALS]][window] += 1
    common = lambda b: [f"{word} " for word, _ in sorted(forms[b].items(), key=lambda f: (-f[1], f[0]))[:FORMS]]
    return [os.path.commonprefix(common(b)) for b in reversed(order)]


def _fit(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.05) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    x, weights = np.c_[np.ones(len(features)), features], np.zeros(features.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - p) - ridge * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return tuple(weights.tolist())


def train(texts: list[str], toxic: list[bool]) -> Model:
    """Two thirds of the texts make the dictionaries, the rest calibrates them.

    With fewer than ten texts of a class there is too little to learn from, and
    every text scores almost 0.
    """
    if min(sum(toxic), len(toxic) - sum(toxic)) < 10:
        return Model(b" ", b" ", (-20.0, *[0.0] * (LEVELS + 2)))
    taught = [n % 3 != 0 for n in range(len(texts))]
    kinds: dict[bool, list[set[str]]] = {True: [], False: []}
    for text, is_toxic, use in zip(texts, toxic, taught):
        if use:
            kinds[is_toxic].append(set(_windows(text)))
    common = [w for w, _ in Counter(w for windows in kinds[False] for w in windows).most_common(3_000)]
    tail = f" {' '.join(common[::-1])} ".encode()[-ORDINARY_BYTES:]
    head = f" {' '.join(toxic_words(kinds[True], kinds[False]))}".encode()
    scorer = Scorer(head + tail, tail)
    held = [(scorer.features(text), is_toxic) for text, is_toxic, use in zip(texts, toxic, taught) if not use]
    return Model(head + tail, tail, _fit(np.array([f for f, _ in held]), np.array([t for _, t in held], float)))


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most ``MAX_TOXIC`` and ``MAX_ORDINARY`` texts, picked by a hash of their
    id, are brought to the driver.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    order = (F.xxhash64("doc_id"), "doc_id")
    chosen = (
        marks.where("_toxic = 1").orderBy(*order).limit(MAX_TOXIC)
        .union(marks.where("_toxic = 0").orderBy(*order).limit(MAX_ORDINARY))
    )
    rows = documents.select("doc_id", filled("text").alias("text")).join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.drop_duplicates("text").assign(_rank=lambda r: pd.util.hash_array(r["doc_id"].to_numpy()))
    rows = rows.sort_values(["_toxic", "_rank", "text"])
    return train(rows["text"].tolist(), (rows["_toxic"] == 1).tolist())


def with_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, of each whole text. NULL texts are empty."""

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(score_texts(model, batch.tolist()))
        # Idle workers must not hold the windows of a finished task.
        _scorer(model.toxic, model.ordinary).clear()

    return documents.withColumn("toxicity", toxicity(filled("text")))
