"""Stored demand models: what they predict, what they may depend on, and whether they are any good."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from mensa.operators.forecast import FEATURES, daily_panel, forecast_features
from mensa.operators.forecast_models import (
    compare_forecasts,
    fit_forecast_models,
    fit_kernel_models,
    mean_of_training,
    predict_demand,
)
from mensa.operators.models import boosted_trees_fit, kernel_svr_fit
from mensa.plans import queries as q
from mensa.plans.jobs import compare_forecasts_job, forecast_later_job
from mensa.sources.writers import read_fact_table, write_fact_table
from tests.conftest import tables
from tests.test_forecast import planted_features


def test_stored_models_predict_like_fitted_ones(spark, scratch):
    features = planted_features(spark, days=50)
    fit_forecast_models(features.where("date < '2031-11-10'"), n_trees=20).write.parquet(f"{scratch}/models")
    later = features.where("date >= '2031-11-10' OR venue = 2").union(features.where("venue = 1").limit(1).withColumn("venue", F.lit(9)))
    got = predict_demand(spark.read.parquet(f"{scratch}/models"), later).toPandas()
    assert set(got.venue) == {1, 2} and len(got) == 2 * (later.count() - 1)
    rows = features.toPandas().sort_values("date")
    for venue in (1, 2):
        own = rows[rows.venue == venue]
        train = own[own.date < dt.date(2031, 11, 10)]
        model = boosted_trees_fit(train[list(FEATURES)].to_numpy(), train["total"].to_numpy(), 20)
        part = got[(got.venue == venue) & (got.label == "total")].sort_values("date")
        x = own[own.date.isin(set(part.date))][list(FEATURES)].to_numpy()
        assert np.allclose(part.prediction, model.predict(x))


def test_no_rows_to_learn_from(spark):
    features = planted_features(spark, days=5)
    models = fit_forecast_models(features.where("false"))
    assert models.count() == 0 and predict_demand(models, features).count() == 0


def test_predictions_ignore_their_own_day_and_later_ones(spark, scratch):
    facts = q.fact_table(spark, tables("sf0.001")).checkpoint()
    write_fact_table(facts, f"{scratch}/a")
    cut = F.lit("2032-01-15").cast("date")
    write_fact_table(facts.where((F.col("date") < cut) | (F.col("account_id") < "5")).withColumn(
        "amount", F.when(F.col("date") >= cut, F.col("amount") * 3).otherwise(F.col("amount")).cast("decimal(18,2)")
    ), f"{scratch}/b")
    a, b = (
        {(r.venue, r.date, r.label): r.prediction for r in forecast_later_job(spark, f"{scratch}/{x}", f"{scratch}/out-{x}").collect()}
        for x in "ab"
    )
    until = {k for k in a if k[1] <= dt.date(2032, 1, 15)}
    assert until and all(a[k] == b[k] for k in until if k in b)
    assert {k for k in until if k[1] < dt.date(2032, 1, 15)} <= set(b)
    assert any(a[k] != b[k] for k in a if k in b and k not in until)


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_models_beat_the_training_mean(spark, scale, scratch):
    write_fact_table(q.fact_table(spark, tables(scale)), f"{scratch}/facts")
    got = forecast_later_job(spark, f"{scratch}/facts", f"{scratch}/out")
    features = forecast_features(daily_panel(read_fact_table(spark, f"{scratch}/facts")), end=None)
    means = mean_of_training(features.where("date <= '2031-12-31'"))
    errors = got.join(means, ["venue", "label"]).groupBy("label").agg(
        F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("model"), F.avg(F.abs(F.col("actual") - F.col("mean"))).alias("mean")
    )
    rows = errors.collect()
    assert len(rows) == 2 and all(r.model < r["mean"] for r in rows), rows


def test_stored_kernel_models_predict_like_fitted_ones(spark, scratch):
    features = planted_features(spark, days=50)
    known, later = features.where("date < '2031-11-10'"), features.where("date >= '2031-11-10'")
    fit_kernel_models(known).write.parquet(f"{scratch}/models")
    got = predict_demand(spark.read.parquet(f"{scratch}/models"), later).where("venue = 1 AND label = 'n'").toPandas()
    train = known.where("venue = 1").orderBy("date").toPandas()
    model = kernel_svr_fit(train[list(FEATURES)].to_numpy(), train["n"].to_numpy(), gamma=1 / 9, standardize=True)
    expected = model.predict(later.where("venue = 1").orderBy("date").toPandas()[list(FEATURES)].to_numpy())
    assert len(got) > 0 and np.allclose(got.sort_values("date").prediction, expected)


def test_standardized_regression_ignores_units_and_constant_features():
    draw = np.random.default_rng(5)
    x = np.column_stack([draw.normal(size=(80, 3)), np.ones(80)])
    y = 2 * x[:, 0] - x[:, 1] + draw.normal(size=80) / 20
    plain = kernel_svr_fit(x[:60], y[:60], c=10.0, standardize=True).predict(x[60:])
    rescaled = kernel_svr_fit(1000 * x[:60] + 7, 50 * y[:60] + 900, c=10.0, standardize=True).predict(1000 * x[60:] + 7)
    assert np.allclose(rescaled, 50 * plain + 900, atol=0.05)
    assert np.corrcoef(plain, y[60:])[0, 1] > 0.9
    assert np.allclose(kernel_svr_fit(x[:5], np.full(5, 3.0), standardize=True).predict(x[60:]), 3.0)


def test_methods_are_ranked_by_their_error(spark):
    day = dt.date(2032, 1, 1)
    rows = [(1, day, "n", 10.0, 13.0, "b"), (1, day, "n", 30.0, 29.0, "b"), (1, day, "n", 10.0, 12.0, "a"),
            (1, day, "n", 30.0, 32.0, "a"), (1, day, "n", 10.0, 10.0, "c"), (2, day, "n", 0.0, 1.0, "a")]
    frame = spark.createDataFrame(rows, "venue int, date date, label string, actual double, prediction double, method string")
    got = sorted(map(tuple, compare_forecasts(frame).collect()))
    assert got == [(1, "n", 1, "c", 1, 0.0, 0.0), (1, "n", 2, "a", 2, 2.0, 0.1), (1, "n", 3, "b", 2, 2.0, 0.1),
                   (2, "n", 1, "a", 1, 1.0, None)]


def test_comparison_agrees_with_the_later_forecast(spark, scratch):
    write_fact_table(q.fact_table(spark, tables("sf0.001")), f"{scratch}/facts")
    got = compare_forecasts_job(spark, f"{scratch}/facts", f"{scratch}/methods").toPandas()
    assert set(got.groupby(["venue", "label"]).size()) == {4} and got.groupby(["venue", "label"]).days.nunique().max() == 1
    later = forecast_later_job(spark, f"{scratch}/facts", f"{scratch}/later").toPandas()
    errors = (later.actual - later.prediction).abs().groupby([later.venue, later.label]).mean()
    trees = got[got.method == "boosted trees"].set_index(["venue", "label"]).mae
    assert np.allclose(trees.sort_index(), errors.sort_index())
