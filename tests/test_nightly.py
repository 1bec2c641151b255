"""Nights taken in one by one, again or all at once leave the same store."""

from __future__ import annotations

import datetime as dt

from mensa.plans import nightly
from mensa.plans.nightly import NIGHTLY_FACTS, daily_report, nightly_update_job, report_changes, take_in_nights
from mensa.sources.readers import Sources
from mensa.sources.schemas import FACT_COLUMNS, FACT_TABLE
from mensa.operators.enrich import build_fact_table
from mensa.operators.spend import spend_by_venue_date
from tests.fixtures import frames


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def feeds(spark, folder):
    for name, df in zip(("card_trades", "card_accounts", "card_merchants", "weather_samples"), frames(spark)):
        df.write.parquet(f"{folder}/{name}.parquet")
    return Sources.in_folder(folder)


def test_any_way_through_the_nights_leaves_the_same_store(spark, scratch, monkeypatch):
    sources = feeds(spark, f"{scratch}/feeds")
    want = rows(nightly_update_job(spark, sources, f"{scratch}/at-once", single=0))
    assert want == rows(nightly_update_job(spark, sources, f"{scratch}/mixed", single=2))

    path = f"{scratch}/singly"
    nights = [dt.date(2031, 10, 1) + dt.timedelta(days=d) for d in range(5)]
    for night in nights:
        with monkeypatch.context() as patch:  # the night first stops between its two tables
            patch.setattr(nightly, "_changes", lambda *_: 1 / 0)
            try:
                take_in_nights(spark, sources, path, night, night)
            except ZeroDivisionError:
                pass
        take_in_nights(spark, sources, path, night, night)
    assert rows(report_changes(spark, path)) == want
    take_in_nights(spark, sources, path, nights[1], nights[1])
    assert rows(report_changes(spark, path)) == want

    facts = build_fact_table(spark, sources)
    assert rows(spark.read.parquet(f"{path}/transactions").select(*FACT_COLUMNS)) == rows(facts)
    report = spend_by_venue_date(facts).select("venue", "date", "n", "total", "mean")
    assert rows(daily_report(spark, path)) == rows(report.withColumn("total", report.total.cast("decimal(28,2)")))
    assert daily_report(spark, path, nights[0]).agg({"n": "sum"}).first()[0] < facts.count()


def test_a_feed_without_trades_changes_nothing(spark, scratch):
    sources = feeds(spark, f"{scratch}/feeds")
    spark.createDataFrame([], frames(spark)[0].schema).write.parquet(f"{scratch}/none.parquet")
    empty = Sources(f"{scratch}/none.parquet", sources.card_accounts, sources.card_merchants, sources.weather_samples, "")
    assert nightly_update_job(spark, empty, f"{scratch}/store").count() == 0
    take_in_nights(spark, sources, f"{scratch}/quiet", dt.date(2031, 9, 1), dt.date(2031, 9, 1))
    assert report_changes(spark, f"{scratch}/quiet").count() == 0


def test_nightly_facts_leave_the_fact_schema_alone():
    assert FACT_TABLE.names == FACT_COLUMNS and NIGHTLY_FACTS.names == [*FACT_COLUMNS, "received_date"]
