"""The batch jobs: merge, statistics, behaviour and forecast.

Each job reads its inputs, writes its outputs under an output folder and
returns a small DataFrame describing what it produced.  Re-running a job
replaces its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.functions.bands import rain_band, temp_band
from mensa.functions.codes import cohort
from mensa.functions.filters import has_weather, in_date_range, is_workday
from mensa.operators import behavior, forecast, reshape, spend, weather
from mensa.operators.dimensions import account_rejects
from mensa.operators.enrich import fact_table_from_raw
from mensa.operators.forecast_models import (
    compare_forecasts,
    fit_forecast_models,
    fit_kernel_models,
    mean_of_training,
    predict_demand,
)
from mensa.operators.trades import trade_rejects
from mensa.sources.readers import Sources
from mensa.sources.text import (
    read_account_lines,
    read_fact_lines,
    read_merchant_lines,
    read_trade_lines,
    read_weather_lines,
    write_fact_lines,
)
from mensa.sources.writers import read_fact_table, read_report, write_fact_table, write_report, write_rows

REPORT_KEYS = {
    "spend_by_venue": ["venue"],
    "spend_by_stall": ["venue", "stall"],
    "spend_by_venue_date": ["venue", "date"],
    "spend_by_venue_slot": ["venue", "slot"],
    "spend_by_venue_weekday": ["venue", "weekday"],
    "spend_by_gender_venue": ["gender", "venue"],
    "spend_by_gender_stall": ["gender", "venue", "stall"],
    "spend_by_cohort_venue": ["cohort", "venue"],
    "spend_by_cohort_stall": ["cohort", "venue", "stall"],
}


def merge_job(spark: SparkSession, sources: Sources, out: str, as_of_year: int = 2032) -> DataFrame:
    """Clean, deduplicate and enrich the trades; write the fact table and quarantines.

    Writes ``out/transactions`` (Parquet, partitioned by date),
    ``out/daily_weather``, ``out/quarantine/trades`` (rejected raw rows with a
    reason) and ``out/quarantine/accounts`` (undecodable accounts).  Returns
    the fact table as read back from ``out/transactions``.
    """
    feeds = sources.trades(spark), sources.accounts(spark), sources.merchants(spark), sources.weather(spark)
    write_fact_table(_merged(*feeds, out, as_of_year), f"{out}/transactions")
    return read_fact_table(spark, f"{out}/transactions")


def merge_text_job(spark: SparkSession, feeds: str, out: str, as_of_year: int = 2032) -> DataFrame:
    """The merge over tab-separated feeds, one folder of lines each under ``feeds``.

    Writes what :func:`merge_job` writes, but the fact table as tab-separated
    text, and returns it as read back.  Trade lines without exactly five
    fields go to the quarantine; an account or terminal line with a wrong
    number of fields stops the job.
    """
    tx = _merged(
        read_trade_lines(spark, f"{feeds}/card_trades"),
        read_account_lines(spark, f"{feeds}/card_accounts"),
        read_merchant_lines(spark, f"{feeds}/card_merchants"),
        read_weather_lines(spark, f"{feeds}/weather_samples"),
        out,
        as_of_year,
    )
    write_fact_lines(tx, f"{out}/transactions")
    return read_fact_lines(spark, f"{out}/transactions")


def _merged(
    trades: DataFrame, accounts: DataFrame, merchants: DataFrame, samples: DataFrame, out: str, as_of_year: int
) -> DataFrame:
    """The fact rows of the feeds; writes the quarantines and the daily weather."""
    write_rows(trade_rejects(trades), f"{out}/quarantine/trades")
    write_rows(account_rejects(accounts, as_of_year), f"{out}/quarantine/accounts")
    write_rows(weather.daily_weather(samples), f"{out}/daily_weather")
    return fact_table_from_raw(trades, accounts, merchants, samples, as_of_year)


def statistics_job(
    spark: SparkSession, fact_path: str, out: str, start: str = "2031-10-08", end: str = "2031-12-31"
) -> DataFrame:
    """Write all grouped spend reports and both weather-band reports from one scan of the fact table.

    The scan feeds one fine-grained aggregate keyed by every report
    dimension; its size is bounded by venues x stalls x days x slots x
    genders x cohorts, not by the trade volume.  It is checkpointed, and each
    report re-aggregates it, so the fact table is read exactly once.
    """
    tx = read_fact_table(spark, fact_path)
    base = (
        tx.withColumn("cohort", cohort(F.col("student_type"), F.col("study_year")))
        .groupBy("venue", "stall", "date", "slot", "day_type", "gender", "cohort", "temp", "rain")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        .checkpoint()
    )

    def summary(keys):
        return (
            base.groupBy(*keys)
            .agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(28,2)").alias("total"))
            .withColumn("mean", F.col("total").cast("double") / F.col("n"))
        )

    reports = {}
    for name, keys in REPORT_KEYS.items():
        if name == "spend_by_venue_weekday":
            reports[name] = summary([F.col("venue"), F.weekday("date").alias("weekday")])
        else:
            reports[name] = summary(keys)
    temp_days = summary([temp_band(F.col("temp")).alias("band"), F.col("date")]).where(F.col("band").isNotNull())
    rain_rows = base.where(is_workday() & in_date_range(start, end) & has_weather("rain"))
    rain_days = rain_rows.groupBy(rain_band(F.col("rain")).alias("band"), "date").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    reports["demand_by_temp"] = weather.demand_by_band(temp_days)
    reports["demand_by_rain"] = weather.demand_by_band(rain_days)

    return _write_reports(spark, {name: (df, REPORT_KEYS.get(name, ["band"])) for name, df in reports.items()}, out)


def _write_reports(spark: SparkSession, reports: dict, out: str) -> DataFrame:
    """Write each (report, keys) as a sorted file and return (report, rows, n) per report.

    ``n`` sums the report's ``n`` column (``days`` for the band reports), NULL
    when it has none.

    Each report is counted while it is written; the summary is one row per report.
    """
    summary = []
    for name, (df, keys) in reports.items():
        count_col = "days" if name.startswith("demand_") else "n"
        total = F.sum(count_col) if count_col in df.columns else F.max(F.lit(None).cast("bigint"))
        seen = write_report(df, f"{out}/{name}", keys, F.count(F.lit(1)).alias("rows"), total.alias("n"))
        summary.append((name, seen["rows"], seen["n"]))
    return spark.createDataFrame(summary, "report string, rows bigint, n bigint")


def behavior_job(spark: SparkSession, fact_path: str, out: str) -> DataFrame:
    """Write venue and stall transitions, both stay rates, price-versus-stay and the matrix.

    The fact table is scanned once, by the visit pairing: every visit leaves
    it exactly once as a source, so one checkpointed aggregate over (stall,
    next stall or none) yields the stall prices, the stay counts and the stall
    transitions.
    Venue transitions are the roll-up of stall transitions, since the venue is
    part of the stall.
    """
    tx = read_fact_table(spark, fact_path).select("account_id", "merchant_id", "ts", "amount", "venue", "stall")
    edges = behavior.stall_edges(behavior.stall_visits(tx)).checkpoint()
    stats = behavior.stall_stay_stats(edges)
    stall_t = behavior.stall_transitions_from_edges(edges)
    venue_t = stall_t.groupBy(F.col("src_venue").alias("src"), F.col("dst_venue").alias("dst")).agg(
        F.sum("n").alias("n")
    )
    stall_rate = behavior.stay_rate_columns(stats)
    outputs = {
        "venue_transitions": (venue_t, ["src", "dst"]),
        "stall_transitions": (stall_t, ["src_venue", "src_stall", "dst_venue", "dst_stall"]),
        "venue_stay_rate": (behavior.venue_stay_rate(venue_t), ["venue"]),
        "stall_stay_rate": (stall_rate, ["venue", "stall"]),
        "price_vs_stay": (behavior.price_and_stay(stats), ["venue", "stall"]),
        "transition_matrix": (reshape.transition_matrix(venue_t, spark), ["src"]),
    }
    written = _write_reports(spark, outputs, out)
    return written.select(F.col("report").alias("output"), "rows")


def forecast_job(
    spark: SparkSession, fact_path: str, out: str, start: str = "2031-10-08", end: str = "2031-12-31", k: int = 10
) -> DataFrame:
    """Panel, features, folds, boosted cross-validation and the error report.

    Writes ``out/daily_panel`` and ``out/forecast_report`` as tab-separated
    files and ``out/predictions`` as Parquet; returns the report.
    """
    tx = read_fact_table(spark, fact_path)
    panel = forecast.daily_panel(tx).checkpoint()
    write_report(panel, f"{out}/daily_panel", ["venue", "date"])
    features = forecast.forecast_features(panel, start, end).checkpoint()
    predictions = forecast.boosted_forecast_cv(features, k)
    write_rows(predictions, f"{out}/predictions")
    report = forecast.forecast_report(spark.read.parquet(f"{out}/predictions"), features)
    write_report(report, f"{out}/forecast_report", ["venue"])
    return report


def forecast_later_job(
    spark: SparkSession, fact_path: str, out: str, start: str = "2031-10-08", trained_to: str = "2031-12-31"
) -> DataFrame:
    """Fit demand models on the days up to ``trained_to``, store them, and predict each later day from them.

    Writes ``out/models`` and ``out/predictions`` (both Parquet).  Features of a day use sales of days before
    it only, so no prediction depends on its own day or a later one.
    """
    tx = read_fact_table(spark, fact_path)
    features = forecast.forecast_features(forecast.daily_panel(tx), start, None).checkpoint()
    last = F.lit(trained_to).cast("date")
    write_rows(fit_forecast_models(features.where(F.col("date") <= last)), f"{out}/models")
    models = spark.read.parquet(f"{out}/models")
    write_rows(predict_demand(models, features.where(F.col("date") > last)), f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def compare_forecasts_job(
    spark: SparkSession, fact_path: str, out: str, start: str = "2031-10-08", trained_to: str = "2031-12-31"
) -> DataFrame:
    """Which forecast to use for each venue: how far each method is off on the days after ``trained_to``.

    Boosted trees and kernel regressions are fitted on the days up to then, stored under ``out/models`` and
    loaded to predict.  They are held against the two forecasts that need no model: the figures of the venue's
    previous day and the mean of its training days.  Only venues with training days are compared.  Writes and
    returns ``out/comparison``.
    """
    features = forecast.forecast_features(forecast.daily_panel(read_fact_table(spark, fact_path)), start, None).checkpoint()
    last = F.lit(trained_to).cast("date")
    known, later = features.where(F.col("date") <= last), features.where(F.col("date") > last)
    means = mean_of_training(known)
    actual = forecast.naive_predictions(later).drop("fold").join(means, ["venue", "label"])
    found = actual.drop("mean").withColumn("method", F.lit("previous day")).unionByName(
        actual.withColumn("prediction", F.col("mean")).drop("mean").withColumn("method", F.lit("training mean"))
    )
    for method, fit in ("boosted trees", fit_forecast_models), ("kernel regression", fit_kernel_models):
        path = f"{out}/models/{method.replace(' ', '_')}"
        write_rows(fit(known), path)
        found = found.unionByName(predict_demand(spark.read.parquet(path), later).withColumn("method", F.lit(method)))
    report = compare_forecasts(found)
    write_report(report, f"{out}/comparison", ["venue", "label", "rank"])
    return read_report(spark, f"{out}/comparison", report.schema)
