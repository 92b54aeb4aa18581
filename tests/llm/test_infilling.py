"""Fill-in-the-middle texts: exact round trips and a plain formulation."""

from __future__ import annotations

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commitlens.llm import infilling


def _plainly(text: str, doc_id: int) -> tuple[str, str, int]:
    """The same by slicing a list of units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    a, b = sorted((one % (n + 1), two % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return text, "plain", n
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if order % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", n
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", n


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aZé<>PSM \n😀0"), max_size=30), st.integers(0, 500))
def test_output_and_round_trip(text, doc_id):
    output, form, n, prefix, middle = infilling.transform(text.encode(), doc_id)
    assert (output.decode(), form, n) == _plainly(text, doc_id)
    assert infilling.restore(output, form).decode() == text
    if form != "plain":
        cut = output.decode()
        assert len(cut[cut.index("<M>") + 3 :]) == middle
        assert cut[cut.index("<P>") + 3 :][:prefix] == text[:prefix]


def test_whole_tables_with_unusual_rows(spark):
    long = "word, " * 200_000
    rows = [(1, None), (2, ""), (3, "has <M> inside"), (None, "no id here"), (5, long), (5, long)] + [(i, f"text nr {i}") for i in range(9, 60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    clashing = documents.withColumns({"infilling": F.lit(1), "_made": F.lit(2)})
    made = infilling.with_infilling(clashing).select("*", "infilling.output", "infilling.form")
    found = made.withColumn("again", infilling.restored("output", "form")).collect()
    assert [r["again"] for r in found] == [text or "" for _, text in rows]
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert [r["form"] for r in found[:3]] == ["plain"] * 3
    assert found[4]["infilling"] == found[5]["infilling"] and found[0]["_made"] == 2
    assert infilling.with_infilling(documents.limit(0)).count() == 0
