"""Daily demand forecasting: panel, lag features, folds, cross-validation and errors.

The panel has one row per venue and day, so every table here is bounded by
venues x calendar days, however many trades feed it.  Cross-validation
replicates each feature row once per (label, fold) it takes part in and fits
every (venue, label, fold) model in its own grouped pandas task, so the 140
fits of the default protocol run in parallel across the cluster.

Note the protocol, kept on purpose: folds are contiguous but a model also
trains on later dates, and features use the same day's observed weather, so
this is an in-sample error estimate, not a forward-looking backtest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mensa.functions.calendar import weekday
from mensa.functions.filters import has_weather, in_date_range
from mensa.operators.dimensions import DINING_VENUES
from mensa.operators.models import boosted_trees_fit_predict, kernel_svr_fit_predict

FEATURES = ("month", "weekday", "temp", "rain", "wind", "prev_n", "prev_total", "prev_all_n", "prev_all_total")
LABELS = ("n", "total")
PREDICTION_SCHEMA = "venue int, date date, label string, fold int, actual double, prediction double"


def daily_panel(tx: DataFrame) -> DataFrame:
    """Venue by day demand with calendar and weather: the forecast input.

    One aggregation over the fact table: weather depends on the date alone,
    so it is carried through the same grouping.
    """
    return (
        tx.groupBy("venue", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("total"),
            F.max("temp").cast("double").alias("temp"),
            F.max("rain").cast("double").alias("rain"),
            F.max("wind").cast("double").alias("wind"),
        )
        .select(
            "venue",
            "date",
            F.month("date").alias("month"),
            weekday(F.col("date")).alias("weekday"),
            "temp",
            "rain",
            "wind",
            "n",
            "total",
            (F.col("total").cast("double") / F.col("n")).alias("mean"),
        )
    )


def forecast_features(panel: DataFrame, start: str = "2031-10-08", end: str | None = "2031-12-31") -> DataFrame:
    """Nine numeric features and two labels per venue and day.

    Rows are filtered to [start, end] first; without an end, to all from the start on.  prev_* come from the venue's
    previous row; prev_all_* are the all-venue totals on that row's date.
    Each venue's first row, and rows without weather, are then dropped.
    """
    rows = panel.where(in_date_range(start, end) if end else F.col("date") >= F.lit(start).cast("date"))
    day = Window.partitionBy("date")
    rows = rows.withColumns({"all_n": F.sum("n").over(day), "all_total": F.sum("total").over(day)})
    w = Window.partitionBy("venue").orderBy("date")
    lagged = rows.select(
        "*",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("n").over(w).alias("prev_n"),
        F.lag("total").over(w).alias("prev_total"),
        F.lag("all_n").over(w).alias("prev_all_n"),
        F.lag("all_total").over(w).alias("prev_all_total"),
    )
    kept = lagged.where(F.col("prev_date").isNotNull() & has_weather())
    return kept.select(
        "venue",
        "date",
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.col("n").cast("double").alias("n"),
        F.col("total").cast("double").alias("total"),
    )


def forecast_folds(features: DataFrame, k: int = 10) -> DataFrame:
    """Contiguous, unshuffled folds 0..k-1 per venue in date order.

    ``ntile`` gives the first (m mod k) folds one row more, as required.
    """
    return with_folds(features, k).select("venue", "date", "fold")


def with_folds(features: DataFrame, k: int = 10) -> DataFrame:
    """``features`` with the fold of each row."""
    w = Window.partitionBy("venue").orderBy("date")
    return features.withColumn("fold", F.ntile(k).over(w) - 1)


def stack_labels(df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Each row once per label, with ``label`` and its value as ``actual``."""
    return df.withColumn(
        "_l",
        F.explode(F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).alias("actual")) for l in labels])),
    ).select("*", "_l.label", "_l.actual").drop("_l")


def naive_predictions(features: DataFrame, k: int = 10) -> DataFrame:
    """Previous-day forecast: n by prev_n, total by prev_total."""
    f = stack_labels(with_folds(features, k))
    pred = F.when(F.col("label") == "n", F.col("prev_n")).otherwise(F.col("prev_total"))
    return f.select("venue", "date", "label", "fold", "actual", pred.alias("prediction"))


def fold_errors(predictions: DataFrame) -> DataFrame:
    """Per (venue, label, fold): rows and mean absolute error."""
    return predictions.groupBy("venue", "label", "fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae"),
    )


def forecast_report(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Per venue: MAE per label (unweighted mean over folds), label means and MAE over mean."""
    errors = fold_errors(predictions).groupBy("venue").agg(
        F.avg(F.when(F.col("label") == "n", F.col("mae"))).alias("mae_n"),
        F.avg(F.when(F.col("label") == "total", F.col("mae"))).alias("mae_total"),
    )
    means = features.groupBy("venue").agg(
        F.floor(F.avg("n")).cast("bigint").alias("avg_n"),
        F.avg("total").alias("avg_total"),
    )
    return errors.join(means, "venue").select(
        "venue",
        "mae_n",
        "mae_total",
        "avg_n",
        "avg_total",
        F.try_divide(F.col("mae_n"), F.col("avg_n")).alias("rel_n"),
        F.try_divide(F.col("mae_total"), F.col("avg_total")).alias("rel_total"),
    )


FitPredict = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def cross_validate(
    features: DataFrame,
    fit_predict: FitPredict,
    k: int = 10,
    per_venue: bool = True,
    venue_codes: Sequence[int] = DINING_VENUES,
) -> DataFrame:
    """k-fold cross-validated predictions, one model per (venue, label, fold).

    Each feature row is replicated to the k models of its venue and label: as
    the test row of its own fold, as a training row of the others.  With
    ``per_venue=False`` one model per (label, fold) is fitted over all venues,
    with the venue one-hot encoded as extra features.
    """
    f = stack_labels(with_folds(features, k))
    f = f.withColumn("_model_fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    f = f.withColumn("_test", F.col("_model_fold") == F.col("fold"))
    keys = ["venue", "label", "_model_fold"] if per_venue else ["label", "_model_fold"]
    cols = ["venue", "date", "label", "fold", "_test", "actual", *FEATURES]
    extra = [] if per_venue else list(venue_codes)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[list(FEATURES)].to_numpy(dtype=float)
        if extra:
            onehot = np.stack([(pdf["venue"].to_numpy() == v).astype(float) for v in extra], axis=1)
            x = np.hstack([x, onehot])
        test = pdf["_test"].to_numpy(dtype=bool)
        y = pdf["actual"].to_numpy(dtype=float)
        out = pdf.loc[test, ["venue", "date", "label", "fold", "actual"]].copy()
        if test.any() and (~test).any():
            out["prediction"] = fit_predict(x[~test], y[~test], x[test])
        else:
            out["prediction"] = np.nan
        return out

    # An explicit partition count: adaptive execution would otherwise merge the
    # small model groups into a few tasks and run the fits one after another.
    parallelism = f.sparkSession.sparkContext.defaultParallelism
    return (
        f.select(*cols, "_model_fold")
        .repartition(parallelism, *keys)
        .groupBy(*keys)
        .applyInPandas(fit, PREDICTION_SCHEMA)
    )


def boosted_forecast_cv(
    features: DataFrame, k: int = 10, n_trees: int = 100, learning_rate: float = 0.1, max_depth: int = 3
) -> DataFrame:
    """Cross-validated boosted-tree predictions, one model per venue, label and fold."""
    return cross_validate(
        features,
        lambda x, y, xt: boosted_trees_fit_predict(x, y, xt, n_trees, learning_rate, max_depth),
        k,
    )


def pooled_forecast_cv(
    features: DataFrame,
    k: int = 10,
    n_trees: int = 100,
    learning_rate: float = 0.1,
    max_depth: int = 3,
    fits_at_once: int = 4,
) -> DataFrame:
    """Cross-validated predictions of one boosted-tree model per label and fold for all venues.

    The venue is one-hot encoded.  The training rows grow with the number of
    venues, so each fit is a distributed one by MLlib, and ``fits_at_once`` of
    them share the cluster.
    """
    from multiprocessing.pool import ThreadPool

    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    folded = with_folds(features, k).checkpoint()
    encode = OneHotEncoder(inputCols=["venue"], outputCols=["venue_vec"], dropLast=False, handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*FEATURES, "venue_vec"], outputCol="x")
    prepared = Pipeline(stages=[encode, assemble]).fit(folded).transform(folded).checkpoint()

    def predicted(task: tuple[str, int]) -> DataFrame:
        label, fold = task
        model = GBTRegressor(
            featuresCol="x", labelCol=label, predictionCol="prediction", maxIter=n_trees,
            stepSize=learning_rate, maxDepth=max_depth, lossType="squared", seed=0,
        ).fit(prepared.where(F.col("fold") != fold))
        return model.transform(prepared.where(F.col("fold") == fold)).select(
            "venue", "date", F.lit(label).alias("label"), "fold",
            F.col(label).alias("actual"), F.col("prediction").cast("double").alias("prediction"),
        )

    with ThreadPool(fits_at_once) as pool:
        parts = pool.map(predicted, [(label, fold) for label in LABELS for fold in range(k)], chunksize=1)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def kernel_forecast_cv(
    features: DataFrame, k: int = 10, c: float = 1.0, epsilon: float = 0.1, gamma: float = 1.0 / 9
) -> DataFrame:
    """Cross-validated Gaussian-kernel support vector regression, the alternative model."""
    return cross_validate(
        features,
        lambda x, y, xt: kernel_svr_fit_predict(x, y, xt, c, epsilon, gamma),
        k,
    )
