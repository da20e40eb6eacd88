"""Scalar expressions: stripping, id padding, date parsing and rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    exact_total,
    normalize_order_id,
    parse_us_date,
    parse_us_timestamp,
    round_line,
    strip,
    to_cents,
    to_day,
    yes_no,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_strip_removes_any_unicode_white_space(spark):
    values = [" \tabc　", " x y ", "\ncheese\r", None, "日本 "]
    got = [r[0] for r in one_column(spark, values).select(strip("v")).collect()]
    assert got == [v.strip() if v is not None else None for v in values]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("A-7", "A-007"),
        ("A-0021", "A-021"),
        ("A-21", "A-021"),
        ("A-1234", "A-1234"),
        ("A-000", "A-000"),
        (" A-12\t", "A-012"),
        ("a-12", "a-12"),
        ("B-7", "B-7"),
        ("A-", "A-"),
        ("A-12x", "A-12x"),
        ("A-123456789012345678901234567890", "A-123456789012345678901234567890"),
        (None, None),
    ],
)
def test_normalize_order_id(spark, raw, expected):
    assert one_column(spark, [raw]).select(normalize_order_id("v")).first()[0] == expected


@pytest.mark.parametrize("raw, expected", [("y", True), (" Y ", True), ("y ", True), ("yes", False), ("n", False), (None, False)])
def test_yes_no_is_never_null(spark, raw, expected):
    assert one_column(spark, [raw]).select(yes_no("v")).first()[0] is expected


def test_local_times_do_not_move_in_a_daylight_saving_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = one_column(spark, ["3/8/2020 2:52"]).select(
            parse_us_timestamp("v").alias("ts"), to_day(parse_us_timestamp("v")).alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["ts"] == dt.datetime(2020, 3, 8, 2, 52)
    assert row["d"] == dt.date(2020, 3, 8)


def test_unpadded_us_dates_parse(spark):
    got = one_column(spark, ["5/6/2024", "12/31/2023"]).select(parse_us_date("v")).collect()
    assert [r[0] for r in got] == [dt.date(2024, 5, 6), dt.date(2023, 12, 31)]


def test_malformed_dates_stop_the_job(spark):
    if spark.conf.get("spark.sql.ansi.enabled") != "true":
        pytest.skip("only ANSI mode raises on malformed dates")
    with pytest.raises(Exception):
        one_column(spark, ["13/45/2025"]).select(parse_us_date("v")).collect()


def test_line_rounding_is_half_to_even_on_the_scaled_double(spark):
    # Price x rate of 0.00025 rounds down to even, 1.00005 (just above half) up.
    got = one_column(spark, [0.00025, 1.00005, 74.8285 * 20, None], "double").select(round_line("v")).collect()
    assert [r[0] for r in got] == [0.0002, 1.0001, 1496.57, None]


def test_totals_are_exact_and_round_half_away_from_zero(spark):
    df = one_column(spark, [0.0025, 0.0025, 1.0, None], "double")
    assert df.agg(to_cents(exact_total("v"))).first()[0] == 1.01
    assert one_column(spark, [None], "double").agg(to_cents(exact_total("v"))).first()[0] is None
    negative = one_column(spark, [-0.005], "double").agg(to_cents(exact_total("v"))).first()[0]
    assert negative == -0.01
    assert df.agg(F.count("v")).first()[0] == 3
