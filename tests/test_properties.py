"""Invariants of the reports over the tables and over generated visit histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mensa.operators import behavior, reshape, spend
from mensa.operators.enrich import fact_table_from_raw
from mensa.sources.readers import Sources
from tests.conftest import tables
from tests.test_behavior import VISITS, brute_force_pairs


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_repeated_and_repartitioned_feed_changes_nothing(spark):
    s = Sources.in_folder(tables("odd"))
    raw = s.trades(spark)
    base = fact_table_from_raw(raw, s.accounts(spark), s.merchants(spark), s.weather(spark))
    noisy = raw.unionByName(raw.sample(fraction=0.3, seed=1)).repartition(7)
    again = fact_table_from_raw(noisy, s.accounts(spark), s.merchants(spark), s.weather(spark))
    assert rows(again) == rows(base)


@pytest.fixture(scope="module")
def fact(spark):
    s = Sources.in_folder(tables("odd"))
    return fact_table_from_raw(s.trades(spark), s.accounts(spark), s.merchants(spark), s.weather(spark)).checkpoint()


def test_every_grouping_sums_to_the_fact_count(fact):
    total = fact.count()
    for report in (
        spend.spend_by_venue, spend.spend_by_stall, spend.spend_by_venue_date, spend.spend_by_venue_weekday,
        spend.spend_by_venue_slot, spend.spend_by_venue_day_type, spend.spend_by_gender_venue,
        spend.spend_by_gender_stall, spend.spend_by_cohort_venue, spend.spend_by_cohort_stall,
    ):
        assert report(fact).agg(F.sum("n")).first()[0] == total, report.__name__


def test_shares_sum_to_one_hundred(fact):
    for df, by in ((spend.cohort_share(fact), ["venue"]), (spend.gender_share(fact), ["venue", "stall"])):
        sums = df.groupBy(*by).agg(F.sum("pct").alias("s")).collect()
        assert all(abs(r.s - 100.0) < 1e-9 for r in sums)


def test_tree_has_one_edge_per_non_root_node(fact):
    nodes = reshape.hierarchy_nodes(fact).checkpoint()
    edges = reshape.hierarchy_edges(nodes)
    assert edges.count() == nodes.count() - 1
    assert nodes.select("id").distinct().count() == nodes.count()


def test_rollup_levels_agree(fact):
    r = spend.spend_rollup_venue_stall(fact).checkpoint()
    campus = r.where("level = 0").first()
    assert campus.n == fact.count()
    venues = r.where("level = 1").agg(F.sum("n"), F.sum("total")).first()
    stalls = r.where("level = 2").agg(F.sum("n"), F.sum("total")).first()
    assert tuple(venues) == tuple(stalls) == (campus.n, campus.total)


visit = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(["m1", "m2"]),
    st.integers(min_value=0, max_value=3 * 86400),
    st.integers(min_value=-5, max_value=5),
    st.integers(min_value=1, max_value=3),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(visit, min_size=1, max_size=40, unique_by=lambda v: (v[0], v[1], v[2], v[3])))
def test_pairing_equals_brute_force_on_generated_histories(spark, visits):
    start = dt.datetime(2031, 10, 1)
    data = [(a, m, start + dt.timedelta(seconds=s), Decimal(c), v, "s") for a, m, s, c, v in visits]
    tx = spark.createDataFrame(data, VISITS)
    got = behavior.consecutive_visits(tx, ["venue"]).select("account_id", "src_venue", "dst_venue", "src_ts", "dst_ts")
    assert sorted(map(tuple, got.collect())) == brute_force_pairs(data)
