"""Near duplicates, quality, toxicity, mixing, and the pipeline as a whole."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import cycle

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from commitlens.llm import mixing, near_duplicates, quality, toxicity

SCHEMA = "doc_id long, text string, source string, stats string, mix_slot int"


def prose(seed, words=120):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(2, 8))) for _ in range(words))


def edited(text, seed, share=0.01):
    chosen, words = random.Random(seed), text.split()
    for at in chosen.sample(range(len(words)), max(1, int(share * len(words)))):
        words[at] = "changed"
    return " ".join(words)


def test_copies_and_near_copies_share_a_class(spark):
    passage = prose("shared", 60)
    rows = [(n, prose(n), "a", None, None) for n in range(30)]
    rows += [(100 + n, edited(prose(0), n), "a", None, None) for n in range(40)]
    rows += [(200 + n, f"{prose(n + 500, 80)} {passage}", "a", None, None) for n in range(30)]
    rows += [(300, prose(1), "a", None, None), (301, None, "a", None, None), (302, "", None, None, None), (None, prose(2), "a", None, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == len(rows)
    assert {classes[100 + n] for n in range(40)} == {0}
    assert classes[300] == 1 and classes[302] == 301 and classes[None] == 2
    assert all(classes[200 + n] == 200 + n for n in range(30)), "a shared passage makes no near duplicate"
    kept = Counter(r.class_id for r in found if r.is_kept)
    assert set(kept.values()) == {1} and set(kept) == set(classes.values())


def test_a_text_near_only_one_of_many_edited_copies_joins_them(spark):
    words = prose("base", 400).split()

    def changed(places, mark):
        return " ".join(f"{mark}{n}" if n in places else w for n, w in enumerate(words))

    rows = [(n, changed({5 + n}, "copy"), "a", None, None) for n in range(300)]
    for n in range(10):
        near, far = set(range(20 + n, 380, 60)), set(range(40 + n, 400, 45))
        rows += [(1000 + n, changed(near, f"x{n}x"), "a", None, None), (2000 + n, changed(near | far, f"x{n}x"), "a", None, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.class_id for r in found} == {0}


def common_run_share(a, b):
    """Share of five-word runs that the longest common subsequence of two texts holds."""
    runs = [[tuple(w[i : i + 5]) for i in range(len(w) - 4)] for w in (a.split(), b.split())]
    row = [0] * (len(runs[1]) + 1)
    for x in runs[0]:
        before = row
        row = [0]
        for n, y in enumerate(runs[1]):
            row.append(before[n] + 1 if x == y else max(before[n + 1], row[n]))
    return row[-1] / (len(runs[0]) + len(runs[1]) - row[-1])


@pytest.mark.parametrize("part", [near_duplicates.PART, 2_000])
def test_classes_of_a_family_equal_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART", part)
    base = prose("family", 90)
    texts = [edited(edited(base, n, 0.01 * (n % 6)), n % 9, 0.03) for n in range(60)]
    expected = list(range(60))
    for a in range(60):
        for b in range(a):
            if expected[a] != expected[b] and common_run_share(texts[a], texts[b]) >= 0.8:
                expected = [min(expected[a], expected[b]) if e in (expected[a], expected[b]) else e for e in expected]
    assert 5 < len(set(expected)) < 55
    rows = [(n, text, "a", None, None) for n, text in enumerate(texts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(expected))


def test_buckets_with_the_same_members_are_compared_once(spark):
    first, again, other = (near_duplicates.PLACES * n + place for n, place in ((9, 1), (2, 3), (5, 0)))
    members = {first: [1, 2, 3], again: [3, 2, 1], other: [1, 2]}
    shared = spark.createDataFrame([(b, n, 10, 1) for b, ids in members.items() for n in ids], "bucket long, id long, size long, leader long")
    mixed = near_duplicates._mixed(shared, spark.createDataFrame([(2, 1), (1, 1)], "id long, root long"))
    assert sorted((r.bucket, r.id) for r in mixed.collect()) == [(first, 1), (first, 2), (first, 3)]


def test_rows_are_picked_by_id(spark):
    ids = [0, 63, 64, 127, (1 << 33) + 5]
    rows = spark.createDataFrame([(n, "x") for n in [*range(200), *range(1 << 33, (1 << 33) + 70)]], "id long, text string")
    found = near_duplicates._among(rows, spark.createDataFrame([(n,) for n in [*ids, 64]], "id long"))
    assert found.columns == ["id", "text"] and sorted(r.id for r in found.collect()) == ids


def test_a_very_long_text_and_its_near_copy_share_a_class(spark):
    long = prose("long", 300_000)
    rows = [(1, long, "a", None, None), (2, f"{long} and more", "a", None, None), (3, long[: len(long) // 2], "a", None, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in found} == {1: 1, 2: 1, 3: 3}


def test_rows_keep_their_numbers_when_files_are_split_anew(spark, tmp_path, monkeypatch):
    rows = [(n, prose(n % 60), "a", None, None) for n in range(120)]
    spark.createDataFrame(rows, SCHEMA).repartition(12).write.parquet(str(tmp_path / "documents"))
    setting, store, sizes = "spark.sql.files.maxPartitionBytes", near_duplicates.stored, cycle(["1m", "128m"])

    def store_and_split_anew(frame, name):
        result = store(frame, name)
        spark.conf.set(setting, next(sizes))
        return result

    monkeypatch.setattr(near_duplicates, "stored", store_and_split_anew)
    try:
        kept = near_duplicates.without_duplicates(spark.read.parquet(str(tmp_path / "documents"))).collect()
    finally:
        spark.conf.unset(setting)
    assert sorted(r.doc_id for r in kept) == list(range(60))


def test_no_documents_have_no_classes(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_alignment_minds_the_order_of_words():
    text = prose(5, 200)
    words = text.split()
    a, same, turned = near_duplicates.shingles([text, text.upper(), " ".join(words[100:] + words[:100])])
    assert near_duplicates.aligned_similarity(a, same) == 1
    assert near_duplicates.aligned_similarity(a, turned) < 0.8


def brute_statistics(text):
    words, seen, repeated_lines = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


@pytest.mark.parametrize(
    "text", ["", " \n\t", "a b", "one\n two \none\n\n two ", "é è # $$ <b>", "la " * 30, f"{prose(1)} x {prose(1)}\n{prose(1, 9)}"]
)
def test_statistics_equal_brute_force(text):
    assert quality.describe(text)[:5] == brute_statistics(text)


def test_conditions_on_statistics_describe_each_text_once(spark):
    documents = quality.with_statistics(spark.createDataFrame([("some text",)], "text string"))
    judged = documents.where(~quality.base_failed()).select("stats.*")
    assert judged._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_rules_find_a_threshold_and_keep_clean_texts():
    chosen = np.random.default_rng(3)
    examples = pd.DataFrame({name: chosen.random(600) for name in quality.FEATURES})
    bad = (examples["symbols_per_word"] > 0.7).to_numpy()
    rules = quality.learn_rules(examples, bad)
    rejected = np.logical_or.reduce([quality._covers(rule, examples) for rule in rules])
    assert (rejected == bad).mean() > 0.98
    assert quality.learn_rules(examples, np.zeros(600, bool)) == []


def test_toxicity_is_learnt_from_words_that_mark_toxic_texts():
    # The insults are made up for the test.
    insults = ["zorgle", "blatfink", "quompy"]
    texts = [prose(n) for n in range(240)]
    toxic = [n % 4 == 0 for n in range(240)]
    texts = [f"{t} {insults[n % 3]} {insults[(n + 1) % 3]} {t[:50]}" if bad else t for n, (t, bad) in enumerate(zip(texts, toxic))]
    model = toxicity.train(texts, toxic)
    scores = toxicity.score_texts(model, [prose(1_000), f"{prose(1_001)} zorgle and quompy {prose(1_002)}", ""])
    assert scores[0] < 0.3 and scores[1] > 0.7 and scores[2] < 0.5
    assert toxicity.score_texts(toxicity.train(["a"], [True]), ["a", ""]).max() < 0.01


@pytest.mark.parametrize(
    "weights,blocks_off", [([5, 3, 1.5, 0.5], 1), ([1], 1), ([999] + [1] * 999, 1), ([1.7**-n for n in range(20)], 1.2)]
)
def test_mixing_stays_within_about_one_block_of_the_weights(spark, weights, blocks_off):
    given = spark.createDataFrame([(f"s{n}", float(w)) for n, w in enumerate(weights)], "source string, weight double")
    blocks = mixing.shares(given).select("source", "shares", F.explode(F.sequence(F.lit(0), F.lit(5_999))).alias("nth"))
    slots = blocks.select(mixing.slot(F.col("nth"), F.col("shares")).alias("slot"), "source").where("slot < 6000").toPandas()
    slots = slots.sort_values("slot")
    assert slots["slot"].tolist() == list(range(6_000)), "each slot serves one source"
    wanted, served = np.array(weights) / sum(weights), np.zeros(len(weights))
    for time, source in enumerate(slots["source"].str[1:].astype(int), 1):
        served[source] += 1
        assert np.abs(served - wanted * time).max() < blocks_off


def test_mixing_keeps_every_row(spark):
    rows = [(n, prose(n, 20), None if n % 7 == 0 else "big" if n % 3 else "small", "s", 1) for n in range(200)] + [(0, None, None, None, None)] * 2
    rows += [(900, "long " * 200_000, "big", None, None)]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA).withColumn("_source", F.lit(1)), block_chars=500)
    assert mixed.columns == ["doc_id", "text", "source", "stats", "_source", "mix_slot", "mix_offset"]
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(r[0] for r in rows)


def test_given_weights_decide_the_mix(spark):
    rows = [(n, "x" * 100, "ab"[n % 2]) for n in range(4_000)]
    weights = spark.createDataFrame([("a", 4.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights, block_chars=1_000)
    first = mixed.orderBy("mix_slot", "mix_offset").limit(2_000).groupBy("source").count().collect()
    assert {r["source"]: round(r["count"] / 2_000, 2) for r in first} == {"a": 0.8, "b": 0.2}


def test_every_stage_takes_odd_rows_and_clashing_columns(spark, tmp_path):
    rows = [(n, prose(n), "a" if n % 3 else "b", "own", n) for n in range(40)]
    rows += [(50, prose(1), None, None, None), (51, None, "a", "own", 1), (None, prose(60), "a", None, 2), (52, "", "a", None, 3)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(n, 1, 0) for n in range(20)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, str(tmp_path))
        result.write.parquet(str(tmp_path / f"stage-{n}"))
        last, docs = docs, spark.read.parquet(str(tmp_path / f"stage-{n}"))
        if name != "packing":
            assert docs.columns == last.columns
            assert stage(spark, last.limit(0), str(tmp_path)).count() == 0
            assert {r.mix_slot for r in docs.where("doc_id < 40").collect()} == set(range(40)), "columns keep their values"
    assert {r.doc_id for r in docs.collect()} == {*range(40), None}


def test_the_first_sequences_hold_the_sources_in_their_target_shares(spark, tmp_path):
    rows = [(n, prose(n, 60), "small" if n % 6 == 0 else "large") for n in range(12_000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents"))
    corpus_pipeline.mix_sources(spark, spark.read.parquet(str(tmp_path / "documents")), "").write.parquet(str(tmp_path / "mixed"))
    pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(str(tmp_path / "mixed")), "").toPandas()
    assert sorted(pieces["doc_id"]) == list(range(12_000))
    first = pieces[pieces["sequence_id"] <= pieces["sequence_id"].drop_duplicates().quantile(0.4, "lower")]
    share = first["length"][first["doc_id"] % 6 == 0].sum() / first["length"].sum()
    assert abs(share - 1 / (1 + 5**0.7)) < 0.03
