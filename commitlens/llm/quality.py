"""Quality rules: a decision list learnt from labelled text statistics.

Sequential covering learns one rule at a time. It grows a conjunction of
thresholds on part of the labelled texts until the texts it covers are nearly
all bad, prunes it on the rest, and removes what it covers. The rules stay
readable and become one ordered conditional expression of Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import filled

#: Labelled texts that rules are learnt from, at most.
MAX_EXAMPLES = 20_000
#: A rule must be right about this share of the texts it rejects.
PRECISION = 0.97
#: Labelled texts that a rule must reject, at least.
MIN_COVER = 10

WINDOW = 8
_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"

STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_upper_words long, n_exclamations long"
)

#: What rules may compare with thresholds, as SQL over the statistics.
FEATURES = {
    "mean_word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "upper_word_share": "n_upper_words / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "words_per_line": "n_words / n_lines",
}


def _repeated(words: list[bytes]) -> int:
    """Words in windows of eight words that occur twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    order = np.sort(runs)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    # Hashes only find the candidates; the words themselves decide.
    starts = np.flatnonzero(np.isin(runs, twice)).tolist()
    windows = [tuple(words[i : i + WINDOW]) for i in starts]
    seen = Counter(windows)
    covered = np.zeros(len(words) + 1, np.int64)
    for i, window in zip(starts, windows):
        if seen[window] > 1:
            covered[i] += 1
            covered[i + WINDOW] -= 1
    return int((np.cumsum(covered) > 0).sum())


def describe(text: str) -> tuple[int, ...]:
    """The ``STATISTICS`` of one text. Words are runs of anything but ASCII white space."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        text.count("!"),
    )


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a struct ``stats`` with the ``STATISTICS`` of each whole text."""

    @F.pandas_udf(STATISTICS)
    def stats(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in STATISTICS.split(", ")]
        for batch in texts:
            yield pd.DataFrame([describe(t) for t in batch], columns=names, dtype="int64")

    # Otherwise Spark would describe texts again for each condition on the result.
    return documents.withColumn("stats", stats.asNondeterministic()(filled("text")))


def base_failed(stats: str = "stats") -> Column:
    """Texts of under 20 words, or with over 30 % of words in repeated windows."""
    n_words, repeated = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (n_words < 20) | (100 * repeated > 30 * n_words)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def covers(self, examples: pd.DataFrame) -> np.ndarray:
        values = examples[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, examples: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.covers(examples) for c in rule]) if rule else np.ones(len(examples), bool)


def _grow(examples: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until the rule is pure."""
    rule: Rule = ()
    while 0 < bad.sum() < len(bad):
        start, best = np.log2(bad.mean()), (1e-9, None)
        for feature in FEATURES:
            values = examples[feature].to_numpy()
            distinct = np.unique(values)
            cuts = np.unique(np.searchsorted(distinct, np.quantile(values, np.linspace(0, 1, 65), method="lower")))
            for threshold in [(distinct[i] + distinct[i + 1]) / 2 for i in cuts if i + 1 < len(distinct)]:
                above = values > threshold
                for side, covered in ((True, above), (False, ~above)):
                    hits = bad[covered].sum()
                    if hits:
                        gain = hits * (np.log2(hits / covered.sum()) - start)
                        if gain > best[0]:
                            best = (gain, Condition(feature, side, float(threshold)))
        if best[1] is None:
            break
        rule += (best[1],)
        covered = best[1].covers(examples)
        examples, bad = examples[covered], bad[covered]
    return rule


def _prune(rule: Rule, examples: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Drop conditions from the end while that doesn't cost accuracy."""

    def worth(r: Rule) -> float:
        covered = _covers(r, examples)
        return (2 * bad[covered].sum() - covered.sum()) / max(1, covered.sum())

    choices = [rule[:n] for n in range(len(rule), 0, -1)]
    return max(choices, key=lambda r: (round(worth(r), 6), -len(r))) if choices else rule


def learn_rules(examples: pd.DataFrame, bad: np.ndarray, seed: int = 5) -> list[Rule]:
    """Ordered rules that reject bad texts: two thirds grow a rule, the rest prunes it."""
    rules: list[Rule] = []
    part = np.random.default_rng(seed).random(len(examples)) < 2 / 3
    while bad[part].sum() >= MIN_COVER:
        rule = _prune(_grow(examples[part], bad[part]), examples[~part], bad[~part])
        covered = _covers(rule, examples)
        if not rule or covered.sum() < MIN_COVER or bad[covered].mean() < PRECISION:
            break
        rules.append(rule)
        examples, bad, part = examples[~covered], bad[~covered], part[~covered]
    return rules


def learn(documents: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules from ``labels`` (``doc_id``, ``quality``: 0 is bad, 1 is good).

    At most ``MAX_EXAMPLES`` labelled documents, picked by a hash of their id,
    are described and brought to the driver as numbers. Without labels there
    are no rules.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_EXAMPLES)
    )
    examples = with_statistics(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    columns = [F.expr(sql).alias(name) for name, sql in FEATURES.items()]
    rows = examples.where(~base_failed()).select("_quality", "stats.*").select("_quality", *columns).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    return learn_rules(rows, rows["_quality"].to_numpy() == 0)


def verdict(rules: list[Rule], stats: str = "stats") -> Column:
    """Number of the first rule that rejects a text (from 1), else NULL."""
    found = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        sql = " and ".join(c.sql() for c in rule)
        for name in (part.split()[0] for part in STATISTICS.split(", ")):
            sql = _qualified(sql, name, stats)
        found = F.when(F.expr(sql), F.lit(n)).otherwise(found)
    return found


def _qualified(sql: str, name: str, stats: str) -> str:
    return " ".join(f"{stats}.{name}" if token == name else token for token in sql.split(" "))


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``stats``, ``base_failed``, ``rejected_by`` and ``kept`` to all documents.

    NULL texts have no words and fail the base rules, as empty ones do.
    ``rejected_by`` numbers the learnt rule that rejects a text; ``kept`` is
    true for texts that neither base rules nor learnt rules reject.
    """
    rules = learn(documents, labels)
    judged = with_statistics(documents).withColumn("base_failed", base_failed())
    judged = judged.withColumn("rejected_by", F.when(~F.col("base_failed"), verdict(rules)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
