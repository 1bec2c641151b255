"""Live venue traffic in 10-minute event-time windows, tolerating late arrivals.

A row is late, and left out, if its ``ts`` lies more than ``lateness_days``
before the greatest ``ts`` among the rows received earlier.  Spark's watermark
moves once per micro-batch, so it would count a late row that shares its batch
with the newer ones; here each row is judged on its own, by ``received_at``.

Under the output folder, ``finished/batch=<k>`` holds the windows that batch k
closed: no later row can count in them any more.  ``open/batch=<k>`` holds the
windows still open after it, and ``newest/batch=<k>`` the greatest ``ts`` so
far.  A batch starts from what the batch before it left, so one replayed after
a restart gives the same again.  Open windows span the lateness only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mensa.functions.calendar import minute_number
from mensa.streaming.runs import start_batches

NEWEST = "newest timestamp_ntz"
WINDOWS = "venue int, window_start timestamp_ntz, n bigint, total decimal(28,2)"


def mark_late(rows: DataFrame, newest: dt.datetime | None, lateness_days: int = 4) -> DataFrame:
    """``rows`` with ``late``; ``newest`` is the greatest ``ts`` of all earlier batches.

    Rows that arrived in the same instant don't judge one another; rows without ``received_at`` count as
    received before all others.  The greatest ``ts`` before a row's minute of arrival and that by its end
    settle nearly every row.  Only for a row between the two do the instants within its minute count.
    """
    rows_of = rows.withColumn("_minute", minute_number(F.col("received_at")))
    minutes = rows_of.groupBy("_minute").agg(F.max("ts").alias("_top"))
    before = F.max("_top").over(Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1))
    days = F.expr(f"INTERVAL {lateness_days} DAYS")
    horizons = minutes.withColumn("_before", F.greatest(_ts(newest), before)).select(
        F.col("_minute").alias("_minute_of"),
        (F.col("_before") - days).alias("_from"),
        (F.greatest("_before", "_top") - days).alias("_to"),
    )
    # One row per minute with arrivals: bounded by the calendar, not by the rows.
    placed = rows_of.join(F.broadcast(horizons), F.col("_minute").eqNullSafe(F.col("_minute_of")))
    late = F.coalesce(F.col("ts") < F.col("_from"), F.lit(False))
    open_case = ~late & F.coalesce(F.col("ts") < F.col("_to"), F.lit(False)) & F.col("received_at").isNotNull()
    settled = placed.where(~open_case).select(*rows.columns, late.alias("late"))

    doubtful = placed.where(open_case)
    asked = doubtful.select(F.col("_minute").alias("_asked")).distinct()
    peers = rows_of.join(asked, F.col("_minute").eqNullSafe(F.col("_asked")), "left_semi")
    seen = _tops_before(peers).withColumn("_horizon", F.col("_top_before") - days)
    judged = doubtful.join(seen, F.col("received_at") == F.col("_instant_of"))
    return settled.union(judged.select(*rows.columns, F.coalesce(F.col("ts") < F.col("_horizon"), F.lit(False)).alias("late")))


def _tops_before(rows: DataFrame) -> DataFrame:
    """For each instant of arrival, the greatest ``ts`` of the earlier ones in its minute.

    Instants are put in order within their second and seconds within their minute, so a bulk upload is
    spread over many tasks.
    """
    instants = rows.groupBy("_minute", F.second("received_at").alias("_second"), F.col("received_at").alias("_instant"))
    instants = instants.agg(F.max("ts").alias("_top"))
    seconds = instants.groupBy("_minute", "_second").agg(F.max("_top").alias("_top"))
    earlier = lambda unit, *within: F.max("_top").over(
        Window.partitionBy(*within).orderBy(unit).rowsBetween(Window.unboundedPreceding, -1)
    )
    within_second = instants.select("_minute", "_second", "_instant", earlier("_instant", "_minute", "_second").alias("_a"))
    within_minute = seconds.select("_minute", "_second", earlier("_second", "_minute").alias("_b"))
    return within_second.join(within_minute, ["_minute", "_second"]).select(
        F.col("_instant").alias("_instant_of"), F.greatest("_a", "_b").alias("_top_before")
    )


def _ts(value: dt.datetime | None) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def _summed(windows: DataFrame) -> DataFrame:
    return windows.groupBy("venue", "window_start").agg(
        F.sum("n").alias("n"), F.sum("total").cast("decimal(28,2)").alias("total")
    )


def _window_counts(rows: DataFrame, minutes: int) -> DataFrame:
    """Rows and spend per venue and window; windows are numbered first, so each start is worked out once."""
    minute = minute_number(F.col("ts"))
    counted = rows.groupBy("venue", (minute - F.pmod(minute, F.lit(minutes))).alias("_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(28,2)").alias("total")
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return counted.select("venue", F.timestamp_add("MINUTE", "_start", epoch).alias("window_start"), "n", "total")


def start_slot_traffic_stream(
    rows: DataFrame, path: str, checkpoint: str, minutes: int = 10, lateness_days: int = 4, available_now: bool = True
) -> StreamingQuery:
    """Count and sum ``rows`` (fact rows with ``received_at``) per venue and window of ``minutes``."""

    def advance(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = still_open = None
        if batch_id:
            newest = spark.read.schema(NEWEST).parquet(f"{path}/newest/batch={batch_id - 1}").first()["newest"]
            still_open = spark.read.schema(WINDOWS).parquet(f"{path}/open/batch={batch_id - 1}")
        top = batch.agg(F.greatest(_ts(newest), F.max("ts")).alias("newest")).first()["newest"]
        counted = _window_counts(mark_late(batch, newest, lateness_days).where("NOT late"), minutes)
        windows = (counted if still_open is None else _summed(counted.unionByName(still_open))).checkpoint()
        ends = F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")
        horizon = _ts(top) - F.expr(f"INTERVAL {lateness_days} DAYS")
        finished = F.coalesce(ends <= horizon, F.lit(False))
        windows.where(finished).write.mode("overwrite").parquet(f"{path}/finished/batch={batch_id}")
        windows.where(~finished).write.mode("overwrite").parquet(f"{path}/open/batch={batch_id}")
        # Written last: it marks the batch as complete.
        spark.range(1).select(_ts(top).alias("newest")).write.mode("overwrite").parquet(f"{path}/newest/batch={batch_id}")

    return start_batches(rows, advance, checkpoint, available_now)


def finished_windows(spark: SparkSession, path: str) -> DataFrame:
    """The windows that no later row can change."""
    return spark.read.schema(WINDOWS).parquet(f"{path}/finished/batch=*")


def current_windows(spark: SparkSession, path: str) -> DataFrame:
    """Every window: the finished ones, and those still open with their count so far."""
    last = spark.read.schema(f"{NEWEST}, batch int").parquet(f"{path}/newest").agg(F.max("batch")).first()[0]
    still_open = spark.read.schema(WINDOWS).parquet(f"{path}/open/batch={last}")
    return finished_windows(spark, path).unionByName(still_open)
