"""Paths and active customers against brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from mensa.operators.behavior import frequent_venue_paths
from mensa.plans import queries
from tests.conftest import tables


@pytest.mark.parametrize("min_pct", [1.0, 7.0])
def test_paths_match_brute_force(spark, min_pct):
    tx = queries.fact_table(spark, tables("odd")).checkpoint()
    days = defaultdict(list)
    for r in tx.select("account_id", "date", "ts", "merchant_id", "amount", "venue").collect():
        days[r.account_id, r.date].append((r.ts, r.merchant_id, r.amount, r.venue))
    held = Counter()
    for visits in days.values():
        venues = [v[-1] for v in sorted(visits)]
        held.update({p for n in range(3, len(venues) + 1) for p in combinations(venues, n)})
    want = {(">".join(map(str, p)), len(p), n, 100 * n / len(days)) for p, n in held.items() if 100 * n >= min_pct * len(days)}
    got = {tuple(r) for r in frequent_venue_paths(tx, min_pct).collect()}
    assert got == want
    assert frequent_venue_paths(tx.where("false")).count() == 0


def test_rolling_accounts_are_near_the_exact_counts(spark):
    facts = queries.fact_table(spark, tables("sf0.01")).select("venue", "date", "account_id").distinct().collect()
    seen = defaultdict(set)
    for r in facts:
        seen[r.venue, r.date].add(r.account_id)
        seen[0, r.date].add(r.account_id)
    first, last = min(d for _, d in seen), max(d for _, d in seen)
    got = queries.rolling_active_accounts(spark, tables("sf0.01")).collect()
    assert len(got) == 8 * ((last - first).days + 1) == len({(r.venue, r.date) for r in got})
    for r in got:
        for period in (7, 30):
            exact = len(set().union(*(seen.get((r.venue, r.date - dt.timedelta(days=i)), ()) for i in range(period))))
            assert abs(r[f"accounts_{period}"] - exact) <= (2 if exact < 20 else exact / 10), (r, exact)
