"""Weather roll-up and the demand-versus-weather reports.

Samples arrive every 10 minutes from one station; the reports use one row per
day: maximum temperature, total rain and maximum wind, as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mensa.functions.bands import rain_band, temp_band
from mensa.functions.filters import has_weather, in_date_range, is_workday
from mensa.operators.spend import spend_summary

MEASURE_TYPE = "decimal(10,1)"
MEASURES = ("temp", "rain", "wind")


def sample_date(stamp: F.Column) -> F.Column:
    """Date of a 'yyyyMMddHHmm' stamp from its first 8 characters, NULL if not a real date."""
    head = F.substring(stamp, 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}\z"), F.try_to_date(head, "yyyyMMdd"))


def _distinct_dated_samples(samples: DataFrame) -> DataFrame:
    """Distinct raw samples with a real date, with how many identical copies each had."""
    cols = samples.columns
    return (
        samples.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("date", sample_date(F.col("stamp")))
        .where(F.col("date").isNotNull())
    )


def _usable(df: DataFrame) -> F.Column:
    return F.col("temp").isNotNull() & F.col("rain").isNotNull() & F.col("wind").isNotNull()


def daily_weather(samples: DataFrame) -> DataFrame:
    """One row per date with a usable sample: max temp, summed rain, max wind.

    A sample is skipped whole when any of the three measures is NULL;
    identical repeated rows count once.  Values are exact one-place decimals,
    so summing rain cannot drift across a band edge.
    """
    distinct = samples.dropDuplicates().withColumn("date", sample_date(F.col("stamp")))
    used = distinct.where(F.col("date").isNotNull() & _usable(distinct))
    return used.groupBy("date").agg(
        F.max(F.col("temp").try_cast(MEASURE_TYPE)).alias("temp"),
        F.sum(F.col("rain").try_cast(MEASURE_TYPE)).cast(MEASURE_TYPE).alias("rain"),
        F.max(F.col("wind").try_cast(MEASURE_TYPE)).alias("wind"),
    )


def weather_sample_audit(samples: DataFrame) -> DataFrame:
    """Per date: raw samples, repeated copies, skipped (incomplete) and used samples."""
    d = _distinct_dated_samples(samples)
    return d.groupBy("date").agg(
        F.sum("copies").alias("samples"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(~_usable(d)).alias("skipped"),
        F.count_if(_usable(d)).alias("used"),
    )


def spend_by_temp_day(tx: DataFrame) -> DataFrame:
    """Daily count and spend over all venues, tagged with the day's temperature band."""
    rows = tx.where(has_weather("temp")).withColumn("band", temp_band(F.col("temp")))
    return spend_summary(rows, ["band", "date"])


def spend_by_rain_day(tx: DataFrame, start: str = "2031-10-08", end: str = "2031-12-31") -> DataFrame:
    """Daily count and spend on workdays in [start, end] with rain, tagged with the rain band."""
    rows = tx.where(is_workday() & in_date_range(start, end) & has_weather("rain")).withColumn(
        "band", rain_band(F.col("rain"))
    )
    return spend_summary(rows, ["band", "date"])


def demand_by_band(band_days: DataFrame) -> DataFrame:
    """Per band: days, and average daily count and spend truncated to whole numbers."""
    return band_days.groupBy("band").agg(
        F.count(F.lit(1)).alias("days"),
        F.expr("sum(n) div count(1)").alias("avg_daily_n"),
        F.floor(F.sum("total") / F.count(F.lit(1))).cast("bigint").alias("avg_daily_total"),
    )


def demand_by_temp(tx: DataFrame) -> DataFrame:
    """Average daily transactions and spend per temperature band."""
    return demand_by_band(spend_by_temp_day(tx))


def demand_by_rain(tx: DataFrame, start: str = "2031-10-08", end: str = "2031-12-31") -> DataFrame:
    """Average daily transactions and spend per rain band, workdays in the date range."""
    return demand_by_band(spend_by_rain_day(tx, start, end))


def dates_without_weather(tx: DataFrame) -> DataFrame:
    """Dates that have transactions but no daily weather, with their count and spend."""
    return (
        tx.where(F.col("temp").isNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    )


def weather_demand_correlation(tx: DataFrame, weather: DataFrame) -> DataFrame:
    """Pearson correlation of daily campus demand with each daily weather measure.

    Demand is aggregated per date first (one row per day), so the correlation
    runs over a table bounded by the calendar, not by the trade volume.
    """
    demand = tx.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    days = demand.join(F.broadcast(weather), "date").select(
        F.col("n").cast("double").alias("n"),
        F.col("total").cast("double").alias("total"),
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
    )
    stacked = days.select(
        "n",
        "total",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in MEASURES])
        ).alias("m"),
    ).select("n", "total", "m.measure", "m.x")
    return stacked.groupBy("measure").agg(
        F.count(F.lit(1)).alias("days"),
        _pearson("n", "x").alias("corr_n"),
        _pearson("total", "x").alias("corr_total"),
    )


def _pearson(a: str, b: str) -> F.Column:
    """Pearson correlation, NULL when either side is constant."""
    return F.when((F.stddev_pop(a) > 0) & (F.stddev_pop(b) > 0), F.corr(a, b))


def minute_weather(samples: DataFrame, most_minutes: int = 60) -> DataFrame:
    """``minute, temp, rain, until``: for each minute the latest usable sample, at most ``most_minutes`` old.

    A sample counts with all three measures and a stamp that is a real minute.  ``until`` is the last
    moment at which it still counts.  There is one row per minute of the calendar at most.
    """
    parts = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})\z"
    stamp = F.regexp_replace("stamp", parts, "$1-$2-$3 $4:$5:00").try_cast("timestamp_ntz")
    used = samples.where(F.col("stamp").rlike(parts) & _usable(samples)).select(
        stamp.alias("stamp"), F.col("temp").try_cast(MEASURE_TYPE).alias("temp"), F.col("rain").try_cast(MEASURE_TYPE).alias("rain")
    )
    single = used.where("stamp IS NOT NULL").groupBy("stamp").agg(F.min(F.struct("temp", "rain")).alias("s"))
    # One station's samples: their number is bounded by the calendar.
    following = F.lead("stamp").over(Window.orderBy("stamp"))
    until = F.expr(f"stamp + INTERVAL {most_minutes} MINUTE")
    last = F.least(until, F.col("following") - F.expr("INTERVAL 1 MINUTE"))
    return single.select("stamp", "s.*", following.alias("following")).select(
        F.explode(F.sequence("stamp", last, F.expr("INTERVAL 1 MINUTE"))).alias("minute"), "temp", "rain", until.alias("until")
    )


def spend_by_visit_weather(tx: DataFrame, samples: DataFrame) -> DataFrame:
    """Count and spend per venue, hour, temperature band and whether it rained, by the weather at the visit.

    Each transaction takes the latest sample before it, up to an hour old; without one it is left out.
    Transactions are first summed per venue and minute, so the join carries one row for each of these
    and no busy day or hour meets in one task.
    """
    minute = F.date_trunc("minute", "ts").cast("timestamp_ntz")
    minutes = tx.groupBy("venue", minute.alias("minute"), (F.col("ts") == minute).alias("whole")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")
    )
    # The minute that begins when a sample ends counts for its first second only.
    in_time = (F.col("minute") < F.col("until")) | F.col("whole")
    daily = (
        minutes.join(minute_weather(samples), "minute")
        .where(in_time)
        .groupBy("venue", F.hour("minute").alias("hour"), temp_band(F.col("temp")).alias("band"), (F.col("rain") > 0).alias("raining"), F.to_date("minute").alias("date"))
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    return (
        daily.groupBy("venue", "hour", "band", "raining")
        .agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(28,2)").alias("total"), F.count(F.lit(1)).alias("days"))
        .select("venue", "hour", "band", "raining", "n", "total", (F.col("total").cast("double") / F.col("n")).alias("mean"), "days")
    )
