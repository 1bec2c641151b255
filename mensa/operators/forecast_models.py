"""Demand forecasts for days to come: models are fitted once, stored as a table, and loaded to predict.

Each row of a model table holds one venue's model for one label as plain arrays, so the models can be
read, compared and applied wherever the table can.  A table holds boosted trees or kernel regressions;
its columns tell which.  Both steps run one task per venue and label; only that venue's days meet in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mensa.operators.forecast import FEATURES, stack_labels
from mensa.operators.models import BoostedTrees, KernelRegression, boosted_trees_fit, kernel_svr_fit

Model = BoostedTrees | KernelRegression
MODEL = "venue int, label string, trained_to date, n_rows long, features array<string>"
TREES = (
    "base double, learning_rate double, feature array<int>, threshold array<double>, low array<int>, high array<int>, "
    "value array<double>, roots array<int>"
)
KERNELS = (
    "gamma double, intercept double, centre array<double>, spread array<double>, support array<double>, weight array<double>"
)
PREDICTIONS = "venue int, date date, label string, actual double, prediction double"


def fit_forecast_models(
    features: DataFrame, n_trees: int = 100, learning_rate: float = 0.1, max_depth: int = 3
) -> DataFrame:
    """Boosted trees per venue and label, fitted to all rows of ``features``; a venue without rows has none."""
    return _fitted(features, lambda x, y: boosted_trees_fit(x, y, n_trees, learning_rate, max_depth), TREES)


def fit_kernel_models(
    features: DataFrame, c: float = 1.0, epsilon: float = 0.1, gamma: float = 1.0 / len(FEATURES)
) -> DataFrame:
    """A Gaussian-kernel regression per venue and label, on standardized features and labels."""
    return _fitted(features, lambda x, y: kernel_svr_fit(x, y, c, epsilon, gamma, standardize=True), KERNELS)


def _fitted(features: DataFrame, fit_model: Callable[[np.ndarray, np.ndarray], Model], columns: str) -> DataFrame:
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        model = fit_model(rows[list(FEATURES)].to_numpy(float), rows["actual"].to_numpy(float))
        head = {"venue": rows["venue"].iat[0], "label": rows["label"].iat[0], "trained_to": rows["date"].max(), "n_rows": len(rows)}
        return pd.DataFrame([head | {"features": list(FEATURES)} | model._asdict()])

    parallelism = features.sparkSession.sparkContext.defaultParallelism
    stacked = stack_labels(features).select("venue", "label", "date", "actual", *FEATURES)
    spread = stacked.repartition(parallelism, "venue", "label")
    return spread.groupBy("venue", "label").applyInPandas(fit, f"{MODEL}, {columns}")


def predict_demand(models: DataFrame, features: DataFrame) -> DataFrame:
    """``venue, date, label, actual, prediction`` for every row of ``features`` whose venue has a model.

    A model must have been fitted to the columns that ``features`` has now; otherwise this fails.
    """
    kind = next(k for k in (BoostedTrees, KernelRegression) if set(k._fields) <= set(models.columns))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = rows[["venue", "date", "label", "actual"]].assign(prediction=0.0)
            place = out.columns.get_loc("prediction")
            for at in rows.groupby(["venue", "label"]).indices.values():
                first = rows.iloc[at[0]]
                if list(first["features"]) != list(FEATURES):
                    raise ValueError(f"the model of venue {first['venue']} was fitted to {list(first['features'])}")
                model = kind(*(first[f] for f in kind._fields))
                out.iloc[at, place] = model.predict(rows.iloc[at][list(FEATURES)].to_numpy(float))
            yield out

    rows = stack_labels(features).select("venue", "date", "label", "actual", *FEATURES)
    with_model = rows.join(models.select("venue", "label", "features", *kind._fields), ["venue", "label"])
    return with_model.mapInPandas(predict, PREDICTIONS)


def compare_forecasts(predictions: DataFrame) -> DataFrame:
    """How far each ``method`` was off per venue and label, the best first.

    ``mae`` is the mean absolute error over the ``days`` predicted, ``relative`` its share of the mean of
    what happened (null if that is 0).  Methods with equal errors are ranked by name.
    """
    errors = predictions.groupBy("venue", "label", "method").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae"),
        F.avg("actual").alias("_mean"),
    )
    best_first = Window.partitionBy("venue", "label").orderBy("mae", "method")
    return errors.select(
        "venue", "label", F.row_number().over(best_first).alias("rank"), "method", "days", "mae",
        F.try_divide(F.col("mae"), F.col("_mean")).alias("relative"),
    )


def mean_of_training(features: DataFrame) -> DataFrame:
    """``venue, label, mean``: the forecast that a model has to beat."""
    return stack_labels(features).groupBy("venue", "label").agg(F.avg("actual").alias("mean"))
