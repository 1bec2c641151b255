"""Boundary cases of the column functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mensa.functions.bands import rain_band, temp_band
from mensa.functions.calendar import day_type, slot_label, time_slot
from mensa.functions.codes import cohort
from mensa.functions.validation import reject_reason


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_time_slot_boundaries(spark):
    ts = [dt.datetime(2031, 9, 1, 0, 0, 0), dt.datetime(2031, 9, 1, 7, 9, 59),
          dt.datetime(2031, 9, 1, 7, 10, 0), dt.datetime(2031, 9, 1, 23, 59, 59)]
    assert one_column(spark, ts, "ts timestamp_ntz", time_slot) == [0, 42, 43, 143]


def test_slot_label(spark):
    assert one_column(spark, [0, 37, 92, 143], "s int", slot_label) == ["00:00", "06:10", "15:20", "23:50"]


def test_day_type(spark):
    days = [dt.date(2031, 9, 5), dt.date(2031, 9, 6), dt.date(2031, 9, 7), dt.date(2031, 9, 8)]
    assert one_column(spark, days, "d date", day_type) == ["WD", "WE", "WE", "WD"]


def test_temp_band(spark):
    temps = [Decimal("-2.0"), Decimal("9.9"), Decimal("10.0"), Decimal("24.9"), Decimal("25.0"), Decimal("40.0"), None]
    assert one_column(spark, temps, "t decimal(10,1)", temp_band) == [0, 0, 1, 3, 4, 4, None]


def test_rain_band_is_right_closed(spark):
    rain = [Decimal("1.0"), Decimal("1.1"), Decimal("5.0"), Decimal("20.0"), Decimal("100.0"), Decimal("100.1"), None]
    assert one_column(spark, rain, "r decimal(10,1)", rain_band) == [0, 1, 1, 2, 3, 4, None]


def test_cohort(spark):
    df = spark.createDataFrame(
        [("U", 0), ("U", 1), ("U", 4), ("U", 5), ("M", 9), ("P", 2), (None, 1)], "t string, y int"
    )
    got = [r[0] for r in df.select(cohort(F.col("t"), F.col("y"))).collect()]
    assert got == ["W", "U1", "U4", "W", "M", "P", "W"]


def test_reject_reasons(spark):
    # Made-up raw lines covering each rule and its order.
    rows = [
        ("a", "2031-09-01 07:00:00", "350", None),
        ("a", "2031-09-01 07:00:00", "1630.0", None),
        ("a", "2031-09-01 07:00:00", "-120", None),
        ("a", "2031-09-01 07:00:00", "0", None),
        ("a", None, None, "short_line"),
        (None, None, "10", "short_line"),
        (None, "2031-09-01 07:00:00", "10", "no_account"),
        ("a", "2031-9-3 7:05:09", "10", "bad_ts"),
        ("a", "2031-11-31 10:00:00", "10", "bad_ts"),
        ("a", "2031-13-01 10:00:00", "10", "bad_ts"),
        ("a", "2031-09-01 24:00:00", "10", "bad_ts"),
        ("a", " 2031-09-01 07:00:00", "10", "bad_ts"),
        ("a", "2031-09-01 07:00:00\n", "10", "bad_ts"),
        ("a", "2031-09-01 07:00:00", "127.5", "bad_amount"),
        ("a", "2031-09-01 07:00:00", "abc", "bad_amount"),
        ("a", "2031-09-01 07:00:00", "", "bad_amount"),
        ("a", "2031-09-01 07:00:00", "12O", "bad_amount"),
        ("a", "2031-09-01 07:00:00", "NaN", "bad_amount"),
        ("a", "2031-09-01 07:00:00", " 12", "bad_amount"),
        ("a", "2031-09-01 07:00:00", "+12", "bad_amount"),
        ("a", "2031-09-01 07:00:00", "12.00", "bad_amount"),
        ("a", "2031-09-01 07:00:00", "99999999999999999999", "bad_amount"),
    ]
    df = spark.createDataFrame(rows, "account_id string, ts string, amount string, want string")
    got = df.select("want", reject_reason(F.col("account_id"), F.col("ts"), F.col("amount")).alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]
