"""The filter audit against a simulation of every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from commitlens.llm.filter_audit import filter_audit


def _failing(rows):
    """The filters that each row fails, decided one by one."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        yield {name for name, fails in checks.items() if fails}


def _simulated(rows, labels):
    quality, toxic = ({i: row[n] for i, *row in labels} for n in (0, 1))
    failing, found, shares = list(_failing(rows)), {}, Counter()
    parts = {source or "" for *_, source in rows}
    for part in parts:
        own = [(row[0], fails) for row, fails in zip(rows, failing) if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                shares[part, name] += len(removed)
                found[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in fails for _, fails in own) - len(removed),
                    sum(fails == {name} for _, fails in own),
                    sum(quality.get(i) == 1 for i in removed), sum(toxic.get(i) == 1 for i in removed),
                )
    return {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def _rows():
    draw = random.Random(3)
    texts = [None, "", "short text", "SHOUTING " * 60, "with # sign " + " ".join(f"w{i}" for i in range(60)), "é x " * 70]
    texts += [" ".join(f"{draw.choice('abcdefgh')}{draw.randint(0, 80)}" for _ in range(draw.randint(30, 90))) for _ in range(30)]
    return [(i, draw.choice(texts), draw.choice(["web", "books", None])) for i in draw.sample(range(1000), 120)]


def test_equals_a_simulation_of_all_orders(spark):
    rows = _rows()
    labels = [(i, i % 2, int(i % 5 == 0)) for i, *_ in rows[::2]] + [(5000, 1, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    clashing = documents.withColumns({c: F.lit("x") for c in ("part", "failed", "id", "good", "n")})
    found = filter_audit(clashing, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == _simulated(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_long_texts_missing_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([(None, 1, None), (1, None, 1), (1, 1, 0)], "doc_id long, quality int, toxic int")
    long = " ".join(f"w{i}" for i in range(300_000))
    documents = spark.createDataFrame([(1, long, "a"), (1, long, "a"), (None, long, "a")], "doc_id long, text string, source string")
    row = filter_audit(documents, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row["removed"], row["kept"], row["good_lost"], row["toxic_lost"], row["shapley"]) == (2, 1, 1, 1, 240)
    assert filter_audit(documents.limit(0), labels).count() == 0
    assert filter_audit(documents, labels.limit(0)).count() == 600
