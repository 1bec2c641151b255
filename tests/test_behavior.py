"""Visit pairing against a brute-force version, and the transition identities."""

from __future__ import annotations

import re
from collections import Counter

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mensa.operators.behavior import (
    consecutive_visits,
    stall_stay_rate,
    transition_stationary_share,
    venue_stay_rate,
    venue_transitions,
)
from mensa.plans import queries
from tests.conftest import tables

VISITS = "account_id string, merchant_id string, ts timestamp_ntz, amount decimal(18,2), venue int, stall string"


def brute_force_pairs(rows):
    by_account = {}
    for r in rows:
        by_account.setdefault(r[0], []).append(r)
    out = []
    for visits in by_account.values():
        visits.sort(key=lambda r: (r[2], r[1], r[3]))
        out += [(a[0], a[4], b[4], a[2], b[2]) for a, b in zip(visits, visits[1:])]
    return sorted(out)


def made_up_visits(seed=7):
    """One very busy account over many days, visits across midnight and same-second ties."""
    rnd = random.Random(seed)
    start = dt.datetime(2031, 9, 1)
    rows = []
    for i in range(3000):
        acc = "hot" if i % 3 else f"a{rnd.randrange(40)}"
        ts = start + dt.timedelta(seconds=rnd.randrange(20 * 86400))
        rows.append((acc, f"m{rnd.randrange(5)}", ts, Decimal(rnd.randrange(-100, 2000)) / 100, rnd.randrange(1, 8), "s"))
    rows += [("tie", "m2", start, Decimal("1.00"), 2, "s"), ("tie", "m1", start, Decimal("1.00"), 1, "s")]
    rows += [("one", "m1", start, Decimal("1.00"), 1, "s")]
    rows += [("mid", "m1", start.replace(hour=23, minute=59), Decimal("1.00"), 3, "s"),
             ("mid", "m1", start + dt.timedelta(days=1, minutes=1), Decimal("1.00"), 4, "s")]
    return rows


def test_pairs_match_brute_force(spark):
    rows = made_up_visits()
    tx = spark.createDataFrame(rows, VISITS).repartition(5)
    got = consecutive_visits(tx, ["venue"]).select("account_id", "src_venue", "dst_venue", "src_ts", "dst_ts")
    assert sorted(tuple(r) for r in got.collect()) == brute_force_pairs(rows)


def test_pairs_match_brute_force_with_hourly_pieces(spark):
    rows = made_up_visits(11)
    tx = spark.createDataFrame(rows, VISITS)
    got = consecutive_visits(tx, ["venue"], split=F.date_trunc("hour", F.col("ts"))).select(
        "account_id", "src_venue", "dst_venue", "src_ts", "dst_ts"
    )
    assert sorted(tuple(r) for r in got.collect()) == brute_force_pairs(rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_transition_identities(spark, scale):
    tx = queries.fact_table(spark, tables(scale)).checkpoint()
    edges = venue_transitions(tx).checkpoint()
    n_pairs = edges.agg(F.sum("n")).first()[0]
    assert n_pairs == tx.count() - tx.select("account_id").distinct().count()
    stall_rates = stall_stay_rate(tx)
    assert stall_rates.agg(F.sum("out")).first()[0] == n_pairs
    assert stall_rates.count() == tx.select("venue", "stall").distinct().count()
    rates = venue_stay_rate(edges).collect()
    assert all(0 <= r.stay_pct <= 100 for r in rates)
    shares = transition_stationary_share(tx, edges).collect()
    share, total = {r.venue: r.share for r in shares}, tx.count()
    assert abs(sum(share.values()) - 1) < 1e-9
    # One more step of the chain leaves the shares as they are.
    out, after = Counter(), Counter()
    for r in edges.collect():
        out[r.src] += r.n
    for r in edges.collect():
        after[r.dst] += share[r.src] * r.n / out[r.src]
    assert all(abs(after[v] - share[v]) < 1e-9 for v in share)
    seen = {r.venue: r["count"] / total for r in tx.groupBy("venue").count().collect()}
    assert all(abs(r.observed_share - seen[r.venue]) < 1e-12 for r in shares)


def test_busy_accounts_stay_split_behind_a_shuffled_join(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = spark.range(3).selectExpr("cast(id AS string) account_id")
        visits = spark.range(90).selectExpr(
            "cast(id % 3 AS string) account_id", "timestamp_ntz '2031-09-01 00:00:00' + make_dt_interval(0, int(id)) ts",
            "'m' merchant_id", "id amount", "id % 7 venue",
        )
        pairs = consecutive_visits(visits.join(known, "account_id"), ["venue"])
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(account_id#\d+, _split#\d+", plan)
        assert pairs.where("dst_amount = src_amount + 3").count() == pairs.count() == 87
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_visits_move_once(spark):
    plan = venue_transitions(queries.fact_table(spark, tables("sf0.001")))
    plan.collect()
    final = plan._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    moves = [line for line in final.splitlines() if re.search(r"(?<!Reused)Exchange hashpartitioning\(account_id#\d+, _split", line)]
    assert sum("ReusedExchange" not in line for line in moves) == 1 and "ReusedExchange" in final
