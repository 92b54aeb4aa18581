"""Semantics of the column builders on made-up emails and timestamps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commitlens.functions import expressions as fx


@pytest.fixture(scope="module")
def emails(spark):
    # Made-up addresses covering padding, case, tabs, wildcards and Unicode.
    values = [
        ("me@example.com",),
        ("  ME@Example.COM ",),
        ("\tme@example.com",),
        ("me@example.com ",),
        ("me+ci@example.com",),
        ("me@example.co",),
        (None,),
        ("",),
        ("a\\b@example.com",),
        ("axb@example.com",),
        ("x@example.İom",),
    ]
    return spark.createDataFrame(values, "email string")


def flags(df, column):
    return [r[0] for r in df.select(column).collect()]


def test_is_mine_trims_only_ascii_spaces(emails):
    got = flags(emails, fx.is_mine(F.col("email"), "me@example.com"))
    assert got == [True, True, False, False, False, False, False, False, False, False, False]


def test_is_mine_pattern_wildcards_and_literal_backslash(emails):
    got = flags(emails, fx.is_mine(F.col("email"), "a\\b@example.com"))
    assert got[8] is True and got[9] is False
    got = flags(emails, fx.is_mine(F.col("email"), "a_b@EXAMPLE.com"))
    assert got[8] is True and got[9] is True


def test_like_ignores_only_ascii_case(emails):
    got = flags(emails, fx.like_ascii_ci(F.col("email"), "%@example.___"))
    assert got[0] is True
    assert got[6] is None
    # A non-ASCII capital stays one character, so the three-letter suffix matches.
    assert got[10] is True
    assert got[1] is False  # surrounding spaces must be matched by the pattern


def test_trim_keeps_tabs_and_no_break_spaces(emails):
    got = flags(emails, fx.trim_spaces(F.col("email")))
    assert got[1] == "ME@Example.COM"
    assert got[2] == "\tme@example.com"
    assert got[3] == "me@example.com "


def test_message_default(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("x",)], "m string")
    assert flags(df, fx.message_or_default(F.col("m"))) == ["(no message)", "", "  ", "x"]


def test_timestamp_text_keeps_wall_clock_in_any_zone(spark):
    df = spark.createDataFrame([("2024-01-01 23:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(
                fx.to_timestamp_ntz(F.col("t")).alias("ts"),
                fx.calendar_day(fx.to_timestamp_ntz(F.col("t"))).alias("day"),
            ).first()
            assert row.ts == dt.datetime(2024, 1, 1, 23, 30)
            assert row.day == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),), (None,)], "d date"
    )
    assert flags(df, fx.week_start(F.col("d"))) == [dt.date(2024, 1, 1), dt.date(2024, 1, 8), None]
