"""Named queries over a folder of feeds, one function per report.

Every function takes ``(spark, folder)``, where ``folder`` holds the five
feeds as ``<name>.parquet`` (see :class:`mensa.sources.Sources`), and returns a
DataFrame.  Queries over the fact table rebuild it from the raw feeds in the
same plan, so each query stands alone; the batch jobs in
:mod:`mensa.plans.jobs` write it once for repeated use instead.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.operators import (
    behavior, capacity, dimensions, enrich, forecast, recommend, release, reshape, segments, spend, trades, weather
)
from mensa.plans import charts, jobs, nightly
from mensa.session import input_folder, run_folder
from mensa.sources.readers import Sources
from mensa.sources.writers import read_report, write_json_lines, write_report, write_rows

AS_OF_YEAR = 2032
FORECAST_START, FORECAST_END = "2031-10-08", "2031-12-31"


def _written_report(spark: SparkSession, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Write ``df`` as one sorted tab-separated file in a fresh run folder and read it back."""
    path = f"{run_folder(spark, name)}/{name}"
    write_report(df, path, keys)
    return read_report(spark, path, df.schema)


def _written_rows(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh run folder and read it back."""
    path = f"{run_folder(spark, name)}/{name}"
    write_rows(df, path)
    return spark.read.schema(df.schema).parquet(path)


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction fact table built from the raw feeds in ``folder``."""
    return enrich.build_fact_table(spark, Sources.in_folder(folder), AS_OF_YEAR)


# --- cleaning and dimensions -------------------------------------------------


def clean_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trades; the rejected raw rows go to a quarantine folder with their reason."""
    raw = Sources.in_folder(folder).trades(spark)
    write_rows(trades.trade_rejects(raw), f"{run_folder(spark, 'quarantine')}/trades")
    return trades.clean_trades(raw)


def trade_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw trade rows, written to a quarantine folder."""
    return _written_rows(spark, trades.trade_rejects(Sources.in_folder(folder).trades(spark)), "trade_rejects")


def duplicate_trade_report(spark: SparkSession, folder: str) -> DataFrame:
    return trades.duplicate_trade_report(Sources.in_folder(folder).trades(spark))


def late_trade_report(spark: SparkSession, folder: str) -> DataFrame:
    return trades.late_trade_report(Sources.in_folder(folder).trades(spark))


def account_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded accounts; accounts left out as undecodable are written to a quarantine folder."""
    accounts = Sources.in_folder(folder).accounts(spark)
    write_rows(dimensions.account_rejects(accounts, AS_OF_YEAR), f"{run_folder(spark, 'quarantine')}/accounts")
    return dimensions.account_dimension(accounts, AS_OF_YEAR)


def dining_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dining_merchants(Sources.in_folder(folder).merchants(spark))


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The daily weather table, written and read back."""
    return _written_rows(spark, weather.daily_weather(Sources.in_folder(folder).weather(spark)), "daily_weather")


def weather_sample_audit(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_sample_audit(Sources.in_folder(folder).weather(spark))


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The merge job: writes T partitioned by date (and the quarantines) and returns T as written.

    A rerun over the same folder replaces what the last one wrote.
    """
    return jobs.merge_job(spark, Sources.in_folder(folder), input_folder(spark, "merge", folder), AS_OF_YEAR)


def orphan_trades(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources.in_folder(folder)
    raw_accounts, raw_merchants = s.accounts(spark), s.merchants(spark)
    return enrich.orphan_trades(
        trades.clean_trades(s.trades(spark)),
        raw_accounts,
        dimensions.account_dimension(raw_accounts, AS_OF_YEAR),
        raw_merchants,
        dimensions.dining_merchants(raw_merchants),
    )


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources.in_folder(folder)
    return enrich.feed_reconciliation(
        s.trades(spark),
        dimensions.account_dimension(s.accounts(spark), AS_OF_YEAR),
        dimensions.dining_merchants(s.merchants(spark)),
    )


def monthly_living_cost(spark: SparkSession, folder: str) -> DataFrame:
    s = Sources.in_folder(folder)
    return enrich.monthly_living_cost(
        trades.clean_trades(s.trades(spark)),
        dimensions.account_dimension(s.accounts(spark), AS_OF_YEAR),
        s.merchants(spark),
    )


# --- spend reports -----------------------------------------------------------


def spend_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report, written as one tab-separated file sorted by venue."""
    return _written_report(spark, spend.spend_by_venue(fact_table(spark, folder)), "spend_by_venue", ["venue"])


def spend_by_stall(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_by_stall(fact_table(spark, folder))


def spend_by_venue_date(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_by_venue_date(fact_table(spark, folder))


def spend_by_venue_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_by_venue_weekday(fact_table(spark, folder))


def spend_by_venue_slot(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_by_venue_slot(fact_table(spark, folder))


def spend_by_venue_day_type(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_by_venue_day_type(fact_table(spark, folder))


def spend_by_gender_venue(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_by_gender_venue(fact_table(spark, folder))


def spend_by_gender_stall(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_by_gender_stall(fact_table(spark, folder))


def spend_by_cohort_venue(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_by_cohort_venue(fact_table(spark, folder))


def spend_by_cohort_stall(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_by_cohort_stall(fact_table(spark, folder))


def spend_rollup_venue_stall(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_rollup_venue_stall(fact_table(spark, folder))


def avg_daily_traffic_venue(spark: SparkSession, folder: str) -> DataFrame:
    return spend.avg_daily_traffic_venue(fact_table(spark, folder))


def avg_daily_traffic_stall(spark: SparkSession, folder: str) -> DataFrame:
    return spend.avg_daily_traffic_stall(fact_table(spark, folder))


def avg_slot_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return spend.avg_slot_traffic(fact_table(spark, folder))


def cohort_share(spark: SparkSession, folder: str) -> DataFrame:
    return spend.cohort_share(fact_table(spark, folder))


def cohort_venue_preference(spark: SparkSession, folder: str) -> DataFrame:
    return spend.cohort_venue_preference(fact_table(spark, folder))


def gender_share(spark: SparkSession, folder: str) -> DataFrame:
    return spend.gender_share(fact_table(spark, folder))


def top_stalls_per_venue(spark: SparkSession, folder: str) -> DataFrame:
    return spend.top_stalls_per_venue(fact_table(spark, folder))


def daily_series_markers(spark: SparkSession, folder: str) -> DataFrame:
    return spend.daily_series_markers(fact_table(spark, folder))


def active_accounts_by_venue_day(spark: SparkSession, folder: str) -> DataFrame:
    return spend.active_accounts_by_venue_day(fact_table(spark, folder))


def approx_active_accounts_by_venue_day(spark: SparkSession, folder: str) -> DataFrame:
    return spend.approx_active_accounts_by_venue_day(fact_table(spark, folder))


def rolling_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the last 7 and 30 days, estimated from stored daily sketches."""
    return spend.rolling_active_accounts(
        _written_rows(spark, spend.daily_account_sketches(fact_table(spark, folder)), "account_sketches")
    )


def approx_stall_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return spend.approx_stall_price_quantiles(fact_table(spark, folder))


def account_visit_profile(spark: SparkSession, folder: str) -> DataFrame:
    return spend.account_visit_profile(fact_table(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.customer_segments(fact_table(spark, folder))


def stall_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three stalls for each customer to try."""
    return recommend.stall_recommendations(fact_table(spark, folder))


def venue_closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.venue_closure_impact(fact_table(spark, folder))


def weekday_slot_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return spend.weekday_slot_traffic(fact_table(spark, folder))


def venue_heat(spark: SparkSession, folder: str) -> DataFrame:
    return spend.venue_heat(fact_table(spark, folder), Sources.in_folder(folder).sites(spark))


# --- weather -------------------------------------------------------------------


def spend_by_temp_day(spark: SparkSession, folder: str) -> DataFrame:
    return weather.spend_by_temp_day(fact_table(spark, folder))


def spend_by_rain_day(spark: SparkSession, folder: str) -> DataFrame:
    return weather.spend_by_rain_day(fact_table(spark, folder), FORECAST_START, FORECAST_END)


def demand_by_temp(spark: SparkSession, folder: str) -> DataFrame:
    """The temperature band report, written as one tab-separated file sorted by band."""
    return _written_report(spark, weather.demand_by_temp(fact_table(spark, folder)), "demand_by_temp", ["band"])


def demand_by_rain(spark: SparkSession, folder: str) -> DataFrame:
    """The rain band report, written as one tab-separated file sorted by band."""
    report = weather.demand_by_rain(fact_table(spark, folder), FORECAST_START, FORECAST_END)
    return _written_report(spark, report, "demand_by_rain", ["band"])


def spend_by_visit_weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather.spend_by_visit_weather(fact_table(spark, folder), Sources.in_folder(folder).weather(spark))


def dates_without_weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather.dates_without_weather(fact_table(spark, folder))


def weather_demand_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_demand_correlation(
        fact_table(spark, folder), weather.daily_weather(Sources.in_folder(folder).weather(spark))
    )


# --- behaviour -----------------------------------------------------------------


def venue_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """The venue edge list, written as one tab-separated file sorted by (src, dst)."""
    edges = behavior.venue_transitions(fact_table(spark, folder))
    return _written_report(spark, edges, "venue_transitions", ["src", "dst"])


def stall_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.stall_transitions(fact_table(spark, folder))


def venue_stay_rate(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.venue_stay_rate(behavior.venue_transitions(fact_table(spark, folder)))


def stall_stay_rate(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.stall_stay_rate(fact_table(spark, folder))


def price_vs_stay(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.price_vs_stay(fact_table(spark, folder))


def price_vs_stay_for_venue(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.price_vs_stay_for_venue(fact_table(spark, folder), venue=1)


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.transition_matrix(behavior.venue_transitions(fact_table(spark, folder)), spark)


def stall_transition_matrix_for_venue(spark: SparkSession, folder: str) -> DataFrame:
    edges = behavior.stall_edges(behavior.stall_visits(fact_table(spark, folder)))
    return reshape.stall_transition_matrix(edges, venue=1)


def dining_companions(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.dining_companions(fact_table(spark, folder))


def frequent_venue_paths(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.frequent_venue_paths(fact_table(spark, folder))


def return_interval_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.return_interval_by_venue(fact_table(spark, folder))


def transition_stationary_share(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.transition_stationary_share(fact_table(spark, folder))


# --- reshaped chart data -------------------------------------------------------


def date_series(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.date_series(fact_table(spark, folder))


def slot_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.slot_profile(fact_table(spark, folder))


def weekday_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.weekday_matrix(fact_table(spark, folder))


def hierarchy_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.hierarchy_nodes(fact_table(spark, folder))


def hierarchy_edges(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.hierarchy_edges(reshape.hierarchy_nodes(fact_table(spark, folder)))


def chart_series_export(spark: SparkSession, folder: str) -> DataFrame:
    """The daily series arrays, written as JSON lines and read back."""
    series = reshape.chart_series_export(fact_table(spark, folder))
    path = f"{run_folder(spark, 'chart_series')}/chart_series"
    write_json_lines(series, path, ["venue", "measure"])
    return spark.read.schema(series.schema).json(path)


# --- forecasting ---------------------------------------------------------------


def daily_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast input, written as one tab-separated file sorted by (venue, date)."""
    return _written_report(spark, forecast.daily_panel(fact_table(spark, folder)), "daily_panel", ["venue", "date"])


def _features(spark: SparkSession, folder: str) -> DataFrame:
    panel = forecast.daily_panel(fact_table(spark, folder))
    return forecast.forecast_features(panel, FORECAST_START, FORECAST_END)


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder)


def forecast_folds(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_folds(_features(spark, folder))


def forecast_fold_errors(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.fold_errors(forecast.naive_predictions(_features(spark, folder)))


def naive_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    features = _features(spark, folder).checkpoint()
    return forecast.forecast_report(forecast.naive_predictions(features), features)


def boosted_forecast_cv(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.boosted_forecast_cv(_features(spark, folder).checkpoint())


def kernel_forecast_cv(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.kernel_forecast_cv(_features(spark, folder).checkpoint())


def pooled_forecast_cv(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.pooled_forecast_cv(_features(spark, folder).checkpoint())


def forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """The boosted forecast's error report, written one line per venue in venue order."""
    features = _features(spark, folder).checkpoint()
    predictions = forecast.boosted_forecast_cv(features).checkpoint()
    return _written_report(spark, forecast.forecast_report(predictions, features), "forecast_report", ["venue"])


# --- jobs ----------------------------------------------------------------------


def statistics_reports(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "statistics")
    jobs.merge_job(spark, Sources.in_folder(folder), out, AS_OF_YEAR)
    return jobs.statistics_job(spark, f"{out}/transactions", f"{out}/reports", FORECAST_START, FORECAST_END)


def behavior_job(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "behavior")
    jobs.merge_job(spark, Sources.in_folder(folder), out, AS_OF_YEAR)
    return jobs.behavior_job(spark, f"{out}/transactions", f"{out}/behavior")


def forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "forecast")
    jobs.merge_job(spark, Sources.in_folder(folder), out, AS_OF_YEAR)
    return jobs.forecast_job(spark, f"{out}/transactions", f"{out}/forecast", FORECAST_START, FORECAST_END)


def forecast_later_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each venue's demand on the days after the study period, predicted by stored models."""
    out = run_folder(spark, "forecast-later")
    jobs.merge_job(spark, Sources.in_folder(folder), out, AS_OF_YEAR)
    return jobs.forecast_later_job(spark, f"{out}/transactions", f"{out}/later", FORECAST_START, FORECAST_END)


def forecast_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per venue, how far each forecasting method is off on the days after the study period, the best first."""
    out = run_folder(spark, "forecast-methods")
    jobs.merge_job(spark, Sources.in_folder(folder), out, AS_OF_YEAR)
    return jobs.compare_forecasts_job(spark, f"{out}/transactions", f"{out}/methods", FORECAST_START, FORECAST_END)


def chart_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """The plotted points of every chart, written as one file per chart and read back."""
    sources = Sources.in_folder(folder)
    return charts.chart_data_job(spark, fact_table(spark, folder), sources.sites(spark), run_folder(spark, "charts"))


def nightly_update_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each night's trades changed in the daily report; facts and report are stored."""
    return nightly.nightly_update_job(spark, Sources.in_folder(folder), run_folder(spark, "nightly"), as_of_year=AS_OF_YEAR)


def open_data_release(spark: SparkSession, folder: str) -> DataFrame:
    """The facts as open data, written by date; the secret behind the pseudonyms is new each time and not kept."""
    path = f"{run_folder(spark, 'open-data')}/release"
    facts = _written_rows(spark, fact_table(spark, folder), "facts")  # read twice below
    rows = release.open_data_release(facts, secrets.token_hex(32))
    release.write_release(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
