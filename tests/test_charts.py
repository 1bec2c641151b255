"""Every plotted point equals the report it comes from."""

from __future__ import annotations

import os

import pytest

from mensa.plans import charts, queries
from mensa.sources.readers import Sources
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_points_equal_the_reports(spark, scratch, scale):
    folder = tables(scale)
    facts = queries.fact_table(spark, folder)
    got = charts.chart_data_job(spark, facts, Sources.in_folder(folder).sites(spark), scratch).collect()
    want = {}

    def add(chart, query, series, x, measures):
        for r in getattr(queries, query)(spark, folder).collect():
            for m in measures:
                want[chart, series(r), str(x(r)), m] = None if r[m] is None else float(r[m])

    for r in queries.date_series(spark, folder).collect():
        want |= {("timeline", str(v), str(r.date), m): float(r[f"{m}_{v}"]) for v in range(1, 8) for m in ("n", "total", "mean")}
    for r in queries.weekday_matrix(spark, folder).collect():
        want |= {("radar", str(v), str(r.weekday), "n"): float(r[f"n_{v}"]) for v in range(1, 8)}
    for r in queries.transition_matrix(spark, folder).collect():
        want |= {("chord", str(r.src), str(v), "n"): float(r[f"to_{v}"]) for v in range(1, 8)}
    venue = lambda r: str(r.venue)
    add("slots", "slot_profile", venue, lambda r: r.label, ("n", "total", "mean"))
    add("tree", "hierarchy_nodes", lambda r: "" if r.parent_id is None else str(r.parent_id), lambda r: r.id, ("value",))
    add("scatter", "price_vs_stay", venue, lambda r: r.stall, ("price", "stay_pct"))
    add("cohorts", "cohort_share", venue, lambda r: r.cohort, ("pct",))
    add("genders", "gender_share", lambda r: f"{r.venue}/{r.stall}", lambda r: r.gender, ("pct",))
    for chart in ("temp", "rain"):
        add(chart, f"demand_by_{chart}", lambda r: "", lambda r: r.band, ("avg_daily_n", "avg_daily_total"))
    add("heat", "venue_heat", lambda r: "", venue, ("weight",))
    points = {(r.chart, r.series, r.x, r.measure): r.y for r in got}
    assert len(points) == len(got) and points == pytest.approx(want, nan_ok=True)
    # The facts are read whole, so they are not dealt out by date.
    assert not any(d.startswith("date=") for d in os.listdir(f"{scratch}/transactions"))
    for chart in {r.chart for r in got}:
        assert sum(f.endswith(".json") for f in os.listdir(f"{scratch}/charts/chart={chart}")) == 1
