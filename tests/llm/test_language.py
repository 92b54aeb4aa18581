"""Language prediction: held-out accuracy and unusual rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from commitlens.llm import language

# Invented words of two invented languages.
WORDS = {"aa": "tobi lano mura seki nado".split(), "bb": "krex vlom strub gwint plurk".split()}


def _texts(n: int, seed: int) -> list[tuple[int, str, str]]:
    draw = np.random.default_rng(seed)
    return [(i, " ".join(draw.choice(WORDS[lang], 12)), lang) for i, lang in enumerate(draw.choice(["aa", "bb"], n))]


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_texts_get_their_language(spark):
    model = language.learn(_documents(spark, _texts(60, 1)))
    found = language.with_language(_documents(spark, _texts(200, 2)), model)
    assert found.where("lang_pred != lang or lang_score <= 0.5 or lang_score > 1").count() == 0


def test_counts_equal_those_of_a_plain_loop(spark):
    rows = _texts(30, 3)
    model = language.learn(_documents(spark, rows))
    counts = np.full((2, language.BUCKETS), language.SMOOTHING)
    for _, text, lang in rows:
        np.add.at(counts[int(lang == "bb")], language.features(text), 1)
    assert np.allclose(model.likelihoods.T, np.log(counts / counts.sum(axis=1, keepdims=True)))


def test_features_ignore_case_and_separators():
    assert (language.features("Été, là!") == language.features("  été -- 12 LÀ")).all()
    assert len(language.features("12 !?")) == 0


def test_texts_without_letters_and_very_long_ones(spark):
    model = language.learn(_documents(spark, [*_texts(60, 1), (None, None, "aa"), (7, "gwint", None)]))
    long = "tobi lano " * 150_000
    odd = _documents(spark, [(1, None, "aa"), (2, "", None), (3, "1 + 1 = 2", "aa"), (None, "krex", "aa"), (5, long, None), (5, long, None)])
    clashing = odd.withColumns({"lang_pred": F.lit(1), "_Predicted": F.lit(2), "a.b": F.lit(3)})
    rows = language.with_language(clashing, model).collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "bb", "aa", "aa"]
    assert [r["lang_score"] for r in rows[:3]] == [0, 0, 0]
    assert rows[0]["_Predicted"] == 2 and rows[0]["a.b"] == 3


def test_bounded_training_and_empty_tables(spark):
    texts = _documents(spark, _texts(2_000, 4))
    model = language.learn(texts, max_texts=100)
    assert language.with_language(texts, model).where("lang_pred != lang").count() == 0
    empty = language.learn(texts.limit(0))
    assert {r["lang_pred"] for r in language.with_language(texts.limit(5), empty).collect()} == {"und"}
    assert language.with_language(texts.limit(0), model).count() == 0
