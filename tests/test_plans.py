"""Reports over the fact table read the trade feed once."""

from __future__ import annotations

import pytest

from mensa.plans import queries
from tests.conftest import tables


@pytest.mark.parametrize(
    "name",
    ["avg_daily_traffic_venue", "avg_daily_traffic_stall", "hierarchy_nodes", "hierarchy_edges",
     "weekday_slot_traffic", "forecast_features", "forecast_folds", "feed_reconciliation"],
)
def test_the_trades_are_scanned_once(spark, name):
    plan = getattr(queries, name)(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [account_id" in line and "merchant_id" in line for line in plan.splitlines()) == 1


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_visits_of_one_week_are_paired_without_moving_twice(spark):
    assert "date_trunc(week" in optimized(queries.stall_transitions(spark, tables("sf0.001")))


def test_deliveries_are_dealt_by_trade_before_they_are_counted(spark):
    plan = optimized(queries.late_trade_report(spark, tables("sf0.001")))
    assert "RepartitionByExpression [account_id" in plan


def test_the_release_keeps_its_facts_as_parquet(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    assert queries.open_data_release(spark, tables("sf0.001")).count() > 0
