"""The cleaning, dimensions and merge on a hand-made fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mensa.operators.dimensions import account_dimension, account_rejects, dining_merchants
from mensa.operators.enrich import fact_table_from_raw, orphan_trades
from mensa.operators.trades import clean_trades, duplicate_trade_report, trade_rejects
from mensa.operators.weather import daily_weather, weather_sample_audit
from tests.fixtures import frames


def test_clean_trades_collapses_resends_and_copies(spark):
    trades, *_ = frames(spark)
    clean = clean_trades(trades)
    assert clean.count() == 15
    first = clean.where("account_id = '0001' and merchant_id = 'm1'").collect()
    assert [(r.ts, r.amount_cents) for r in first] == [(dt.datetime(2031, 10, 1, 7, 9, 59), 350)]
    dup = duplicate_trade_report(trades).collect()
    assert [(r.copies, r.syscodes) for r in dup] == [(3, 2)]


def test_rejects_and_clean_cover_the_feed(spark):
    trades, *_ = frames(spark)
    rejects = trade_rejects(trades)
    assert sorted(r.reason for r in rejects.collect()) == ["bad_amount", "bad_ts", "no_account", "short_line"]
    valid_rows = trades.count() - rejects.count()
    assert valid_rows == 17  # 15 clean keys, plus the resend and the copy that collapse into one


def test_account_dimension_latest_line_wins(spark):
    _, accounts, _, _ = frames(spark)
    got = {r.account_id: tuple(r)[1:] for r in account_dimension(accounts, 2032).collect()}
    assert got == {
        "0001": ("M", 20, 2, "U"),
        "0002": ("F", 24, 3, "M"),
        "0003": ("F", 22, 5, "U"),
        "0004": ("M", 21, 1, "U"),
    }
    assert sorted(r.account_id for r in account_rejects(accounts, 2032).collect()) == ["0005", "0006"]


def test_dining_merchants(spark):
    _, _, merchants, _ = frames(spark)
    got = {r.merchant_id: (r.stall, r.venue) for r in dining_merchants(merchants).collect()}
    assert got == {
        "m1": ("Noodles", 1),
        "m2": ("noodles", 1),
        "m3": ("Grill, Bar", 2),
        "m5": ("Noodles", 2),
        "m6": ("Crêpes", 3),
    }


def test_daily_weather_and_audit(spark):
    *_, weather = frames(spark)
    got = {r.date: (r.temp, r.rain, r.wind) for r in daily_weather(weather).collect()}
    assert got == {
        dt.date(2031, 10, 1): (Decimal("24.9"), Decimal("1.6"), Decimal("3.5")),
        dt.date(2031, 10, 2): (Decimal("31.0"), Decimal("5.1"), Decimal("1.0")),
        dt.date(2031, 10, 4): (Decimal("-2.0"), Decimal("0.0"), Decimal("4.0")),
    }
    audit = {r.date: (r.samples, r.repeated, r.skipped, r.used) for r in weather_sample_audit(weather).collect()}
    assert audit[dt.date(2031, 10, 1)] == (5, 1, 1, 3)


def test_fact_table(spark):
    trades, accounts, merchants, weather = frames(spark)
    tx = fact_table_from_raw(trades, accounts, merchants, weather, 2032)
    rows = tx.collect()
    assert len(rows) == 11
    assert sum(r.temp is None for r in rows) == 1  # 2031-10-03 has no weather and stays
    refund = [r for r in rows if r.amount < 0][0]
    assert (refund.date, refund.slot, refund.day_type, refund.amount) == (
        dt.date(2031, 10, 2), 1, "WD", Decimal("-3.00"))
    sat = [r for r in rows if r.merchant_id == "m6"][0]
    assert (sat.day_type, sat.stall, sat.venue, sat.amount) == ("WE", "Crêpes", 3, Decimal("0.00"))


def test_orphans_plus_fact_rows_equal_clean_rows(spark):
    trades, accounts, merchants, weather = frames(spark)
    clean = clean_trades(trades)
    orphans = orphan_trades(clean, accounts, account_dimension(accounts), merchants, dining_merchants(merchants))
    got = {r.reason: r.n for r in orphans.collect()}
    assert got == {"unknown_account": 1, "undecodable_account": 1, "non_dining_merchant": 1, "unknown_merchant": 1}
    tx = fact_table_from_raw(trades, accounts, merchants, weather)
    assert sum(got.values()) + tx.count() == clean.count()
