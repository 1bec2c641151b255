"""The nightly run: take in the trades of one arrival day and keep facts and daily report current.

The store under ``path`` has two tables.  ``transactions`` holds the facts by date and by the night that
brought them; ``report_changes`` holds, for each night, the old and new figures of every venue and date
that it changed.  The newest figures are the daily report, so a report as of any earlier night can still
be read.  A night only replaces its own partitions: one that stopped half way or runs again leaves the
store as one complete run does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from mensa.operators.dimensions import account_dimension, dining_merchants
from mensa.operators.enrich import enrich_transactions
from mensa.operators.trades import TRADE_KEY, valid_deliveries
from mensa.operators.weather import daily_weather
from mensa.plans.incremental import FACT_KEY, stored_table
from mensa.sources.readers import Sources
from mensa.sources.schemas import FACT_TABLE, schema

NIGHTLY_FACTS = StructType([*FACT_TABLE.fields, StructField("received_date", DateType())])
REPORT_CHANGES = schema(
    "received_date DATE, venue INT, date DATE, old_n BIGINT, new_n BIGINT, old_total DECIMAL(28,2), new_total DECIMAL(28,2)"
)


def take_in_nights(
    spark: SparkSession, sources: Sources, path: str, first: dt.date, last: dt.date, as_of_year: int = 2032
) -> None:
    """Take in the trades received from ``first`` to ``last``, both included; usually one and the same night.

    Nights must come in order.  Several at once, as for a backlog, leave the same store as one after another.
    """
    start, end = (F.lit(d).cast("timestamp_ntz") for d in (first, last + dt.timedelta(days=1)))
    received = sources.trades(spark).where((F.col("received_at") >= start) & (F.col("received_at") < end))
    merchants = dining_merchants(sources.merchants(spark))
    trades = (
        valid_deliveries(received)
        .join(merchants, "merchant_id", "left_semi")
        .groupBy(*TRADE_KEY)
        .agg(F.to_date(F.min("received_at")).alias("received_date"))
    )
    accounts = account_dimension(sources.accounts(spark), as_of_year)
    weather = daily_weather(sources.weather(spark))
    facts = enrich_transactions(trades, accounts, merchants, weather, carried=["received_date"])
    stored = stored_table(spark, f"{path}/transactions", NIGHTLY_FACTS)
    if stored is not None:
        facts = facts.checkpoint()
        dates = [r["date"] for r in facts.select("date").distinct().collect()]  # bounded by the calendar
        earlier = stored.where(F.col("date").isin(dates) & (F.col("received_date") < F.lit(first)))
        facts = facts.join(earlier.select(*FACT_KEY), FACT_KEY, "left_anti")
    _replace_partitions(facts, f"{path}/transactions", "date", "received_date")
    _replace_partitions(_changes(spark, path, first, last), f"{path}/report_changes", "received_date")


def _changes(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """What the nights from ``first`` to ``last`` change in the report as it was before them."""
    added = (
        spark.read.schema(NIGHTLY_FACTS).parquet(f"{path}/transactions")
        .where(F.col("received_date").between(F.lit(first), F.lit(last)))
        .groupBy("received_date", "venue", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    )
    before = daily_report(spark, path, first - dt.timedelta(days=1))
    before = before.select("venue", "date", F.col("n").alias("base_n"), F.col("total").alias("base_total"))
    so_far = Window.partitionBy("venue", "date").orderBy("received_date")

    def figures(name: str, kind: str) -> tuple[F.Column, F.Column]:
        new = F.coalesce(f"base_{name}", F.lit(0)) + F.sum(name).over(so_far)
        return (new - F.col(name)).cast(kind).alias(f"old_{name}"), new.cast(kind).alias(f"new_{name}")

    (old_n, new_n), (old_total, new_total) = figures("n", "bigint"), figures("total", "decimal(28,2)")
    return added.join(before, ["venue", "date"], "left").select("received_date", "venue", "date", old_n, new_n, old_total, new_total)


def report_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every figure that a night changed: one row per night, venue and date."""
    changes = stored_table(spark, f"{path}/report_changes", REPORT_CHANGES)
    changes = spark.createDataFrame([], REPORT_CHANGES) if changes is None else changes
    return changes.select(*REPORT_CHANGES.names)


def daily_report(spark: SparkSession, path: str, night: dt.date | None = None) -> DataFrame:
    """Count, total and mean spend per venue and date, as they stand or stood after ``night``."""
    changes = report_changes(spark, path)
    if night is not None:
        changes = changes.where(F.col("received_date") <= F.lit(night))
    latest = changes.groupBy("venue", "date").agg(F.max_by(F.struct("new_n", "new_total"), "received_date").alias("latest"))
    n, total = F.col("latest.new_n"), F.col("latest.new_total")
    return latest.select("venue", "date", n.alias("n"), total.alias("total"), (total.cast("double") / n).alias("mean"))


def nightly_update_job(spark: SparkSession, sources: Sources, path: str, single: int = 3, as_of_year: int = 2032) -> DataFrame:
    """Build a store from a whole feed: the backlog at once, then the last ``single`` nights one by one."""
    span = sources.trades(spark).agg(F.to_date(F.min("received_at")).alias("first"), F.to_date(F.max("received_at")).alias("last")).first()
    if span["first"] is not None:
        nights = [span["last"] - dt.timedelta(days=d) for d in reversed(range(single))]
        nights = [night for night in nights if night > span["first"]]
        backlog = nights[0] - dt.timedelta(days=1) if nights else span["last"]
        take_in_nights(spark, sources, path, span["first"], backlog, as_of_year)
        for night in nights:
            take_in_nights(spark, sources, path, night, night, as_of_year)
    return report_changes(spark, path)


def _replace_partitions(rows: DataFrame, path: str, *partitions: str) -> None:
    writer = rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(path)
