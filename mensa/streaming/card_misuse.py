"""Cards that pay at two venues sooner than anyone could get there, found while payments stream in.

Two payments of an account conflict if the way between their venues takes longer than the time between
them.  Every micro-batch is stored, and the payments around its own are looked at again, so a payment that
arrives weeks late still finds its conflicts.  A batch replayed after a restart replaces its own rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mensa.streaming.runs import start_batches

EARTH_RADIUS = 6_371_000.0  # metres
PAYMENT = ["account_id", "merchant_id", "ts", "amount"]
PAYMENTS = "account_id string, merchant_id string, ts timestamp_ntz, amount decimal(18,2), venue int, batch bigint, date date"
CONFLICTS = "account_id string, merchant_id string, ts timestamp_ntz, amount decimal(18,2), venue int, gap_seconds bigint"

TravelTimes = dict[tuple[int, int], float]


def travel_times(sites: DataFrame, top_speed: float = 10.0) -> TravelTimes:
    """Seconds between every two venues at ``top_speed`` metres a second, along the great circle.

    ``sites`` has one row per venue; those without coordinates are left out.
    """
    rows = sites.where("venue_code IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL").collect()
    places = {r["venue_code"]: (math.radians(r["lat"]), math.radians(r["lng"])) for r in rows}

    def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
        chord = math.sin((a[0] - b[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((a[1] - b[1]) / 2) ** 2
        return 2 * EARTH_RADIUS * math.asin(min(1.0, math.sqrt(chord)))

    return {(u, v): metres(places[u], places[v]) / top_speed for u in places for v in places if u != v}


def _piece(times: TravelTimes) -> F.Column:
    """The number of a payment's stretch of time; conflicts reach at most into the next stretch."""
    return F.floor(_second() / F.lit(max(1, math.ceil(max(times.values(), default=1)))))


def _second() -> F.Column:
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))


def conflicting_payments(payments: DataFrame, times: TravelTimes) -> DataFrame:
    """The payments with a conflict, and the seconds to the nearest payment that they conflict with.

    Of the payments at another venue only the nearest before and after matter.  They are found in stretches
    of time of each account, to which the last and first payments at each venue of the neighbouring
    stretches are added: a very busy card is spread over many tasks, and no two payments are paired.
    """
    own = payments.select(*PAYMENT, "venue", _second().alias("second"), _piece(times).alias("piece"), F.lit(True).alias("own"))
    ends = own.groupBy("account_id", "venue", "piece").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    to_next = F.struct((F.col("piece") + 1).alias("piece"), F.col("last").alias("second"))
    to_previous = F.struct((F.col("piece") - 1).alias("piece"), F.col("first").alias("second"))
    rows = own.unionByName(ends.select("account_id", "venue", F.inline(F.array(to_next, to_previous))), allowMissingColumns=True)

    stretch = Window.partitionBy("account_id", "piece")
    # Few stretches hold two venues; only these are put in order.
    ends = F.struct(F.min("venue").over(stretch).alias("least"), F.max("venue").over(stretch).alias("most"))
    rows = rows.withColumn("venues", ends).where("venues.least < venues.most")
    until, since = stretch.orderBy("second"), stretch.orderBy(F.desc("second"))
    gaps = [F.lit(None).cast("bigint")]
    for venue in sorted({v for _, v in times}):
        there = F.when(F.col("venue") == venue, F.col("second"))
        gap = F.least(F.col("second") - F.max(there).over(until), F.min(there).over(since) - F.col("second"))
        way = F.coalesce(*[F.when(F.col("venue") == u, F.lit(t)) for (u, v), t in times.items() if v == venue])
        gaps.append(F.when(gap < way, gap))
    found = rows.withColumn("gap_seconds", F.array_min(F.array(*gaps)))
    return found.where("own AND gap_seconds IS NOT NULL").select(*PAYMENT, "venue", "gap_seconds")


def start_card_misuse_stream(
    rows: DataFrame, times: TravelTimes, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Store each micro-batch of fact rows under ``path`` with the conflicts that it brings to light."""

    def look(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select(*PAYMENT, "venue", "date").write.mode("overwrite").partitionBy("date").parquet(
            f"{path}/payments/batch={batch_id}"
        )
        stored = spark.read.schema(PAYMENTS).parquet(f"{path}/payments")
        new = stored.where(F.col("batch") == batch_id)
        days = {r["date"] for r in new.select("date").distinct().collect()}  # bounded by the calendar
        days |= {day + dt.timedelta(days=d) for day in days for d in (-1, 1)}
        piece = _piece(times)
        around = new.select("account_id", F.explode(F.sequence(piece - 1, piece + 1)).alias("piece")).distinct()
        near = stored.where(F.col("date").isin(list(days))).withColumn("piece", piece)
        near = near.join(around, ["account_id", "piece"], "left_semi")
        conflicting_payments(near, times).write.mode("overwrite").parquet(f"{path}/conflicts/batch={batch_id}")

    return start_batches(rows, look, checkpoint, available_now)


def current_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Every payment received so far that conflicts with another, with the shortest gap."""
    found = spark.read.schema(CONFLICTS).parquet(f"{path}/conflicts/batch=*")
    return found.groupBy(*PAYMENT, "venue").agg(F.min("gap_seconds").alias("gap_seconds"))
