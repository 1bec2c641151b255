"""Forecast features, folds and error metrics on made-up panels; models on a planted signal."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from mensa.operators.models import kernel_svr_fit_predict
from mensa.operators.forecast import (
    FEATURES,
    boosted_forecast_cv,
    fold_errors,
    forecast_features,
    forecast_folds,
    forecast_report,
    kernel_forecast_cv,
    pooled_forecast_cv,
)

PANEL = "venue int, date date, month int, weekday int, temp double, rain double, wind double, n bigint, total decimal(28,2), mean double"


def panel_row(venue, day, n, weather=True):
    d = dt.date(2031, 10, 8) + dt.timedelta(days=day)
    w = (20.0, 1.0, 3.0) if weather else (None, None, None)
    return (venue, d, d.month, d.weekday(), *w, n, Decimal(n * 10), 10.0)


def test_previous_row_totals_are_matched_by_date(spark):
    rows = [panel_row(1, 0, 10), panel_row(1, 1, 20), panel_row(1, 2, 30), panel_row(2, 0, 1), panel_row(2, 2, 3)]
    got = {
        (r.venue, r.date.day - 8): (r.prev_n, r.prev_all_n)
        for r in forecast_features(spark.createDataFrame(rows, PANEL)).collect()
    }
    assert got == {(1, 1): (10.0, 11.0), (1, 2): (20.0, 20.0), (2, 2): (1.0, 11.0)}


def test_rows_without_weather_are_dropped_after_the_lags(spark):
    rows = [panel_row(1, 0, 10), panel_row(1, 1, 20, weather=False), panel_row(1, 2, 30)]
    got = [(r.date.day - 8, r.prev_n) for r in forecast_features(spark.createDataFrame(rows, PANEL)).collect()]
    assert got == [(2, 20.0)]


def test_fold_sizes(spark):
    df = spark.createDataFrame([(1, dt.date(2031, 10, 1) + dt.timedelta(days=i)) for i in range(84)], "venue int, date date")
    sizes = [r[1] for r in forecast_folds(df).groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [9, 9, 9, 9, 8, 8, 8, 8, 8, 8]
    folds = [r.fold for r in forecast_folds(df).orderBy("date").collect()]
    assert folds == sorted(folds)


def test_mae_is_the_unweighted_mean_over_folds(spark):
    preds = spark.createDataFrame(
        [(1, "n", 0, 1.0, 0.0), (1, "n", 0, 3.0, 0.0), (1, "n", 1, 8.0, 0.0),
         (1, "total", 0, 1.0, 1.0), (1, "total", 1, 1.0, 1.0)],
        "venue int, label string, fold int, actual double, prediction double",
    )
    feats = spark.createDataFrame([(1, 4.0, 2.0), (1, 5.0, 2.0)], "venue int, n double, total double")
    r = forecast_report(preds, feats).first()
    assert (r.mae_n, r.mae_total, r.avg_n, r.avg_total) == (5.0, 0.0, 4, 2.0)
    assert r.rel_n == 1.25
    assert fold_errors(preds).where("label = 'n' and fold = 0").first().mae == 2.0


def planted_features(spark, venues=(1, 2), days=60, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for v in venues:
        for d in range(days):
            f = rng.random(len(FEATURES)) * 10
            n = 100 * v + 30 * f[2] + 5 * rng.random()
            rows.append((v, dt.date(2031, 10, 1) + dt.timedelta(days=d), *map(float, f), float(n), float(n * 9)))
    ddl = "venue int, date date, " + ", ".join(f"{c} double" for c in FEATURES) + ", n double, total double"
    return spark.createDataFrame(rows, ddl)


def mean_baseline_mae(features, k=10):
    folded = features.join(forecast_folds(features, k), ["venue", "date"]).toPandas()
    errs = []
    for _, g in folded.groupby("venue"):
        for f in range(k):
            train, test = g[g.fold != f], g[g.fold == f]
            errs += list(np.abs(test.n - train.n.mean()))
    return float(np.mean(errs))


def test_boosted_cv_beats_the_mean_and_never_trains_on_its_fold(spark):
    features = planted_features(spark)
    preds = boosted_forecast_cv(features).toPandas()
    assert len(preds) == 2 * features.count()
    assert preds.groupby(["venue", "date", "label"]).size().max() == 1
    mae = float(np.mean(np.abs(preds[preds.label == "n"].actual - preds[preds.label == "n"].prediction)))
    assert mae < 0.5 * mean_baseline_mae(features)


def test_pooled_and_kernel_predictions_are_finite(spark):
    features = planted_features(spark, venues=(1, 2, 3), days=30)
    for preds in (pooled_forecast_cv(features, n_trees=5), kernel_forecast_cv(features)):
        p = preds.toPandas()
        assert len(p) == 2 * features.count()
        assert np.isfinite(p.prediction).all()


def test_boosted_cv_beats_the_mean_on_the_tables(spark):
    from mensa.plans import queries
    from tests.conftest import tables

    features = queries.forecast_features(spark, tables("sf0.01")).checkpoint()
    preds = boosted_forecast_cv(features).toPandas()
    folded = features.join(forecast_folds(features), ["venue", "date"]).toPandas()
    baseline = []
    for label in ("n", "total"):
        for _, g in folded.groupby("venue"):
            for f in range(10):
                train, test = g[g.fold != f], g[g.fold == f]
                baseline += list(np.abs(test[label] - train[label].mean()))
    mae = float(np.mean(np.abs(preds.actual - preds.prediction)))
    assert len(preds) == 2 * len(folded)
    assert mae < float(np.mean(baseline))


def test_distributed_pooled_path_predicts_every_row(spark):
    

    features = planted_features(spark, venues=(1, 2), days=20)
    p = pooled_forecast_cv(features, k=3, n_trees=5).toPandas()
    assert len(p) == 2 * features.count()
    assert p.groupby(["venue", "date", "label"]).size().max() == 1
    assert np.isfinite(p.prediction).all()


def test_kernel_regression_follows_a_shift_of_the_labels():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(90, 4))
    y = 3 * x[:, 0] + draw.normal(size=90) / 10
    plain = kernel_svr_fit_predict(x[:70], y[:70], x[70:], c=50.0)
    moved = kernel_svr_fit_predict(x[:70], y[:70] + 8000, x[70:], c=50.0)
    assert np.allclose(moved - plain, 8000, atol=1e-3)
    assert np.corrcoef(plain, y[70:])[0, 1] > 0.8
