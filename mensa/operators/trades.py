"""Cleaning of the raw trade feed.

The feed carries resends (the same trade under a later ``received_at`` or
another ``syscode``), verbatim copies, short lines and malformed values.
``clean_trades`` keeps one row per trade key; ``trade_rejects`` is the
quarantine of rows that fail a rule; the two reports describe resends and
delivery delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.functions.calendar import seconds_between
from mensa.functions.validation import parse_amount_cents, parse_ts, reject_reason

TRADE_KEY = ["account_id", "merchant_id", "ts", "amount_cents"]


def validated_trades(raw: DataFrame) -> DataFrame:
    """Raw rows with the parsed ``ts``/``amount_cents`` and a ``reason`` (NULL when valid).

    The parsed values come out of a one-row ``inline``: Spark moves filters on ``reason`` below a plain
    projection and would then parse every line again for each rule.
    """
    parsed = F.struct(parse_ts(F.col("ts")).alias("ts"), parse_amount_cents(F.col("amount_cents")).alias("amount_cents"))
    lines = raw.select(
        "account_id",
        "merchant_id",
        "syscode",
        F.col("ts").alias("raw_ts"),
        F.col("amount_cents").alias("raw_amount_cents"),
        "received_at",
        F.inline(F.array(parsed)),
    )
    reason = reject_reason(
        F.col("account_id"), F.col("raw_ts"), F.col("raw_amount_cents"), (F.col("ts"), F.col("amount_cents"))
    )
    return lines.withColumn("reason", reason)


def valid_deliveries(raw: DataFrame) -> DataFrame:
    """Every valid raw row, typed, one row per delivery (repeats kept)."""
    v = validated_trades(raw).where(F.col("reason").isNull())
    return v.select("account_id", "merchant_id", "syscode", "ts", "amount_cents", "received_at")


def clean_trades(raw: DataFrame) -> DataFrame:
    """Typed trades, invalid lines dropped, one row per (account, merchant, ts, amount).

    ``syscode`` and ``received_at`` are not part of the key, so resends and
    copies collapse.  The shuffle hashes all four key columns, which spreads a
    hot account or terminal over many tasks; partial aggregation removes
    copies before the exchange.
    """
    return valid_deliveries(raw).select(*TRADE_KEY).dropDuplicates(TRADE_KEY)


def trade_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row that fails validation, unchanged, with the first failed rule."""
    return validated_trades(raw).where(F.col("reason").isNotNull()).select(
        "account_id",
        "merchant_id",
        "syscode",
        F.col("raw_ts").alias("ts"),
        F.col("raw_amount_cents").alias("amount_cents"),
        "received_at",
        "reason",
    )


def duplicate_trade_report(raw: DataFrame) -> DataFrame:
    """Trade keys delivered more than once: copies, distinct syscodes, first and last arrival."""
    return (
        valid_deliveries(raw)
        .groupBy(*TRADE_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("syscode").alias("syscodes"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def late_trade_report(raw: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per event date: deliveries, late ones, the largest delay and resends.

    ``delay = received_at - ts``; a delivery is late when the delay exceeds
    ``late_after_hours``.  ``resent`` counts deliveries beyond the first of
    their trade key.  Two aggregations, the first by trade key and the second by
    date.  Few keys repeat, so deliveries are dealt by key before they are counted:
    counting them in the scan would keep nearly every row of a file in one task's memory.
    """
    per_key = (
        valid_deliveries(raw)
        .repartition(*TRADE_KEY)
        .withColumn("delay_s", seconds_between(F.col("ts"), F.col("received_at")))
        .groupBy(*TRADE_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_if(F.col("delay_s") > F.lit(late_after_hours * 3600.0)).alias("late"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )
    return (
        per_key.groupBy(F.to_date("ts").alias("date"))
        .agg(
            F.sum("copies").alias("rows"),
            F.sum("late").alias("late_rows"),
            (F.max("max_delay_s") / F.lit(3600.0)).alias("max_delay_hours"),
            F.sum(F.col("copies") - 1).alias("resent"),
        )
    )
