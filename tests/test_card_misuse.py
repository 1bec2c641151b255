"""Conflicting payments equal a comparison of all pairs, also when they arrive late."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from mensa.streaming.card_misuse import conflicting_payments, current_conflicts, start_card_misuse_stream, travel_times

ROWS = "account_id string, merchant_id string, ts timestamp_ntz, date date, amount decimal(18,2), venue int"
SITES = "venue_code int, site_name string, lng double, lat double"
START = dt.datetime(2031, 10, 1, 23, 58)


def payments(seed: int, n: int = 300) -> list[tuple]:
    """Made-up payments of a busy card and a few others around midnight; venue 4 has no coordinates."""
    rng = random.Random(seed)
    out = {}
    for _ in range(n):
        ts = START + dt.timedelta(seconds=rng.randrange(4000))
        venue = rng.choice([1, 1, 1, 2, 3, 4])
        row = (rng.choice("aaab") + str(rng.randrange(3)), f"m{venue}", ts, ts.date(), Decimal(rng.randrange(1, 9)), venue)
        out[row] = row
    return list(out)


def brute_force(rows, times):
    found = []
    for a in rows:
        gaps = [
            gap for b in rows
            if a[0] == b[0] and (gap := abs((a[2] - b[2]).total_seconds())) < times.get((a[5], b[5]), 0)
        ]
        if gaps:
            found.append((a[0], a[1], a[2], a[4], a[5], int(min(gaps))))
    return sorted(found)


@pytest.fixture(scope="module")
def times(spark):
    sites = [(1, "A", 100.0, 10.0), (2, "B", 100.0, 10.005), (3, "C", 100.001, 10.0), (4, "D", None, None)]
    return travel_times(spark.createDataFrame(sites, SITES))


def test_travel_times_follow_the_great_circle(times):
    assert set(times) == {(u, v) for u in (1, 2, 3) for v in (1, 2, 3) if u != v}
    assert math.isclose(times[1, 2], math.radians(0.005) * 637_100, rel_tol=1e-9)
    assert math.isclose(times[1, 3], math.radians(0.001) * math.cos(math.radians(10)) * 637_100, rel_tol=1e-6)


@pytest.mark.parametrize("seed", [1, 2])
def test_conflicts_equal_all_pairs(spark, times, seed):
    rows = payments(seed)
    want = brute_force(rows, times)
    assert 0 < len(want) < len(rows)
    assert sorted(map(tuple, conflicting_payments(spark.createDataFrame(rows, ROWS), times).collect())) == want


def test_no_known_places_means_no_conflicts(spark):
    assert conflicting_payments(spark.createDataFrame(payments(3), ROWS), {}).count() == 0


def test_late_payments_find_their_conflicts(spark, scratch, times):
    rows = payments(4)
    random.Random(5).shuffle(rows)
    for i in range(3):
        spark.createDataFrame(rows[i::3], ROWS).write.parquet(f"{scratch}/landing/{i}")
        feed = spark.readStream.schema(ROWS).parquet(f"{scratch}/landing/*")
        start_card_misuse_stream(feed, times, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    assert sorted(map(tuple, current_conflicts(spark, f"{scratch}/out").collect())) == brute_force(rows, times)


def test_only_stretches_with_two_venues_are_put_in_order(spark, times):
    plan = conflicting_payments(spark.createDataFrame(payments(6), ROWS), times)._jdf.queryExecution().optimizedPlan()
    lines = plan.toString().splitlines()
    ordered = max(i for i, line in enumerate(lines) if "Window [" in line and "second#" in line.split("], [")[-1])
    assert any("Filter" in line and "<" in line for line in lines[ordered:])
