"""Parsing of exported text: every odd form a CSV export produces."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adreach.functions.parse import (
    days_between,
    is_missing_cookie,
    is_missing_key,
    normalize_state,
    parse_amount,
    parse_date,
    parse_flag,
    utc_date,
    utc_hour_start,
)
from adreach.operators.typed import drop_unnamed_columns


def _one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(df["v"])).collect()]


def test_parse_date(spark):
    values = ["2021-09-06", " 2021-09-06 ", "2021-09-06 23:59:59", "09/06/2021", "20210906", "", None,
              "2021-02-30", "2021-9-6", "2021-09-06T10:00:00", "2021-09-06 10:00"]
    got = _one_column(spark, values, parse_date)
    d = dt.date(2021, 9, 6)
    assert got == [d, d, d, None, None, None, None, None, None, None, None]


def test_parse_flag(spark):
    values = ["1", "0", "1.0", "0.0", "1.9", " 1 ", "2", "-1.5", "x", "true", "", None, "NaN"]
    assert _one_column(spark, values, parse_flag) == [1, 0, 1, 0, 1, 1, 2, -1, None, None, None, None, None]


def test_parse_amount(spark):
    values = ["12.34", "12", " 68.84 ", "-3.50", "$19.20", "", None, "abc", "1,000.00", "+5", "0.005", "99999999.99"]
    got = _one_column(spark, values, parse_amount)
    assert got == [Decimal("12.34"), Decimal("12.00"), Decimal("68.84"), Decimal("-3.50"), None, None, None, None,
                   None, None, Decimal("0.01"), Decimal("99999999.99")]


def test_missing_keys(spark):
    values = [None, "NaN", " nan ", "NAN", "", "abc", "0"]
    assert _one_column(spark, values, is_missing_key) == [True, True, True, True, False, False, False]
    assert _one_column(spark, values, is_missing_cookie) == [True, True, True, True, True, False, False]
    assert _one_column(spark, [None, 7], is_missing_key, "bigint") == [True, False]


def test_normalize_state(spark):
    assert _one_column(spark, [" ny", "NY ", "Ny", None], normalize_state) == ["NY", "NY", "NY", None]


def test_days_between_ignores_clock_changes(spark):
    dates = [dt.date(2021, 3, 1), dt.date(2021, 9, 21), dt.date(2021, 9, 25), None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one_column(spark, dates, lambda c: days_between(dt.date(2021, 9, 21), c), "date")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [204, 0, -4, None]


def test_utc_helpers_ignore_session_time_zone(spark):
    ts = dt.datetime(2021, 9, 6, 23, 30, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(ts,)], "t timestamp")
        row = df.select(utc_date("t").alias("d"), F.unix_seconds(utc_hour_start("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2021, 9, 6)
    assert row.h == int(dt.datetime(2021, 9, 6, 23, 0, tzinfo=dt.timezone.utc).timestamp())


def test_drop_unnamed_columns_keeps_real_underscore_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "_c0 int, _country int, hhid int, _c12 int")
    out = drop_unnamed_columns(df)
    assert out.columns == ["_country", "hhid"]
    assert out.count() == 1


def test_text_that_only_looks_whole_is_not_rounded_up_or_cut(spark):
    row = spark.range(1).select(parse_flag(F.lit("1.9999999")).alias("flag"), parse_date(F.lit("2021-09-06\n")).alias("date"),
                                parse_amount(F.lit("5.00\n")).alias("amount")).first()
    assert tuple(row) == (1, None, None)


def test_fractions_without_a_leading_zero_are_cut(spark):
    values = [".9999999", "-.9999999", "+.5", ".", "0.9999999", "1.", "-0.5"]
    assert _one_column(spark, values, parse_flag) == [0, 0, 0, None, 0, 1, 0]


def test_amounts_with_many_decimals_are_summed_exactly(spark):
    from adreach.functions.parse import parse_unrounded_amount, round_money

    rows = spark.createDataFrame([("0.0049999999",), ("9999999999999999.00",), ("-9999999999999999.00",)], "v string")
    assert rows.select(round_money(F.sum(parse_unrounded_amount("v")))).first()[0] == 0.0
    assert rows.limit(1).unionAll(rows.limit(1)).select(round_money(F.sum(parse_unrounded_amount("v")))).first()[0] == 0.01
