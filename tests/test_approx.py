"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from mensa.operators.spend import (
    active_accounts_by_venue_day,
    approx_active_accounts_by_venue_day,
    approx_stall_price_quantiles,
)
from mensa.plans import queries
from tests.conftest import tables


def test_distinct_account_estimates(spark):
    tx = queries.fact_table(spark, tables("sf0.01")).checkpoint()
    exact = active_accounts_by_venue_day(tx).withColumnRenamed("accounts", "exact")
    est = approx_active_accounts_by_venue_day(tx.unionByName(tx))  # repeated rows do not move the target
    both = exact.join(est.withColumnRenamed("n", "n2"), ["venue", "date"], "full").collect()
    assert all(r.accounts is not None and r.exact is not None for r in both)
    for r in both:
        tol = 2 if r.exact < 20 else 0.1 * r.exact
        assert abs(r.accounts - r.exact) <= tol
        assert r.n2 == 2 * r.n


def test_price_quantiles_are_within_one_percent_in_rank(spark):
    tx = queries.fact_table(spark, tables("sf0.01")).checkpoint()
    q = approx_stall_price_quantiles(tx).collect()
    amounts = {}
    for r in tx.select("venue", "stall", "amount").collect():
        amounts.setdefault((r.venue, r.stall), []).append(r.amount)
    for r in q:
        values = sorted(amounts[(r.venue, r.stall)])
        n = len(values)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = -(-int(p * n * 1000) // 1000)  # ceil(p * n)
            slack = max(1, int(0.01 * n))
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert got in values[lo - 1 : hi], (r.venue, r.stall, p)
