"""Writers round-trip exactly; plans stay in the JVM and prune what they can."""

from __future__ import annotations

import json
import os

import pytest

from pyspark.sql import functions as F

from mensa.operators.reshape import chart_series_export, date_series
from mensa.operators.spend import spend_by_venue
from mensa.plans import jobs, queries
from mensa.sources.readers import Sources
from mensa.sources.writers import read_fact_table, read_report, write_fact_table, write_json_lines, write_report
from tests.conftest import tables


def test_fact_table_round_trip_and_rerun_replaces(spark, scratch):
    tx = queries.fact_table(spark, tables("sf0.001"))
    path = os.path.join(scratch, "transactions")
    write_fact_table(tx, path)
    write_fact_table(tx, path)
    back = read_fact_table(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in tx.schema]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, tx.collect()))


def test_date_filter_prunes_fact_partitions(spark, scratch):
    path = os.path.join(scratch, "transactions")
    write_fact_table(queries.fact_table(spark, tables("sf0.001")), path)
    plan = read_fact_table(spark, path).where(F.col("date") == "2031-10-08")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_report_round_trip_is_sorted(spark, scratch):
    report = spend_by_venue(queries.fact_table(spark, tables("sf0.001")))
    path = os.path.join(scratch, "spend_by_venue")
    write_report(report, path, ["venue"])
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    back = read_report(spark, path, report.schema).collect()
    assert [r.venue for r in back] == sorted(r.venue for r in back)
    assert sorted(map(tuple, back)) == sorted(map(tuple, report.collect()))


def test_report_is_counted_while_it_is_written(spark, scratch):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("n"))
    figures = F.count(F.lit(1)).alias("rows"), F.sum("n").alias("total")
    assert write_report(rows, f"{scratch}/full", ["id"], *figures) == {"rows": 1000, "total": sum(i % 7 for i in range(1000))}
    assert write_report(rows.where("id < 0"), f"{scratch}/empty", ["id"], *figures) == {"rows": 0, "total": None}
    assert write_report(rows, f"{scratch}/plain", ["id"]) == {}


def test_chart_series_json_lines(spark, scratch):
    tx = queries.fact_table(spark, tables("sf0.001"))
    series = chart_series_export(tx)
    path = os.path.join(scratch, "series")
    write_json_lines(series, path, ["venue", "measure"])
    lines = [json.loads(l) for f in sorted(os.listdir(path)) if f.endswith(".json") for l in open(os.path.join(path, f))]
    assert len(lines) == 21
    n_dates = date_series(tx).count()
    assert all(len(l["dates"]) == len(l["values"]) == n_dates for l in lines)
    wide = date_series(tx).orderBy("date").collect()
    for line in lines:
        assert line["dates"] == [str(r.date) for r in wide]
        assert line["values"] == [float(r[f"{line['measure']}_{line['venue']}"]) for r in wide]


def test_spend_plan_has_no_python_and_prunes_columns(spark):
    df = spend_by_venue(queries.fact_table(spark, tables("sf0.001")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<account_id:string,merchant_id:string,ts:string,amount_cents:string>" in plan


def test_statistics_job_writes_eleven_sorted_reports(spark, scratch):
    out = os.path.join(scratch, "run")
    jobs.merge_job(spark, Sources.in_folder(tables("sf0.001")), out)
    summary = {r.report: (r.rows, r.n) for r in jobs.statistics_job(spark, f"{out}/transactions", f"{out}/reports").collect()}
    assert len(summary) == 11
    n_tx = read_fact_table(spark, f"{out}/transactions").count()
    for name, (rows, n) in summary.items():
        if not name.startswith("demand_"):
            assert n == n_tx, name
    assert summary["spend_by_venue"][0] == 7
    for name, (rows, _) in summary.items():
        expected = getattr(queries, name)(spark, tables("sf0.001"))
        back = read_report(spark, f"{out}/reports/{name}", expected.schema)
        assert back.count() == rows
        assert sorted(map(tuple, back.select(expected.columns).collect())) == sorted(map(tuple, expected.collect())), name


def test_behavior_job_outputs_equal_the_queries(spark, scratch):
    folder = tables("sf0.001")
    out = os.path.join(scratch, "run")
    jobs.merge_job(spark, Sources.in_folder(folder), out)
    summary = {r.output: r.rows for r in jobs.behavior_job(spark, f"{out}/transactions", f"{out}/behavior").collect()}
    assert len(summary) == 6
    for name, rows in summary.items():
        expected = getattr(queries, name)(spark, folder)
        back = read_report(spark, f"{out}/behavior/{name}", expected.schema)
        assert back.count() == rows
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect())), name


def test_report_in_a_given_venue_order(spark, scratch):
    from mensa.sources.writers import literal_order

    report = spend_by_venue(queries.fact_table(spark, tables("sf0.001")))
    path = os.path.join(scratch, "ordered")
    order = [7, 1, 2, 3, 4, 5, 6]
    write_report(report, path, [literal_order("venue", order)])
    back = read_report(spark, path, report.schema).collect()
    assert [r.venue for r in back] == order


def test_forecast_job_reports_what_the_query_does(spark, scratch):
    out = os.path.join(scratch, "run")
    jobs.merge_job(spark, Sources.in_folder(tables("sf0.001")), out)
    report = jobs.forecast_job(spark, f"{out}/transactions", f"{out}/forecast")
    expected = queries.forecast_report(spark, tables("sf0.001"))
    got = [report, read_report(spark, f"{out}/forecast/forecast_report", report.schema)]
    flat = lambda df: [x for row in sorted(map(tuple, df.collect())) for x in row]
    assert flat(got[0]) == pytest.approx(flat(expected)) and flat(got[1]) == pytest.approx(flat(expected))
