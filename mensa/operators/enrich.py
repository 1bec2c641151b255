"""The merge: clean trades joined to accounts, dining terminals and daily weather.

Join strategy:

* dining terminals -- one row per terminal; joined first because it also
  filters out non-dining spend.  No hint: Spark broadcasts it while it is small;
* daily weather -- at most one row per calendar day; broadcast, left join;
* accounts -- grows with the customer base; no hint.  Spark broadcasts it
  while its size estimate is under ``spark.sql.autoBroadcastJoinThreshold``
  (and AQE re-checks at run time); beyond that it becomes a sort-merge join
  whose skewed partitions (a very active account) AQE splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensa.functions.calendar import with_calendar
from mensa.functions.codes import cohort
from mensa.operators.dimensions import account_dimension, dining_merchants
from mensa.operators.trades import TRADE_KEY, valid_deliveries, validated_trades
from mensa.operators.weather import daily_weather
from mensa.sources.readers import Sources
from mensa.sources.schemas import FACT_COLUMNS

AMOUNT_TYPE = "decimal(18,2)"


def cents_to_amount(cents: F.Column) -> F.Column:
    """Exact amount in currency units from whole cents."""
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).try_cast(AMOUNT_TYPE)


def enrich_transactions(
    clean: DataFrame, accounts: DataFrame, merchants: DataFrame, weather: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Build the fact table from clean trades and the three dimensions.

    ``accounts`` is :func:`account_dimension`, ``merchants`` is
    :func:`dining_merchants` and ``weather`` is :func:`daily_weather`.  Trades
    with an unknown or undecodable account, or a non-dining terminal, drop out;
    a date without weather keeps its trades with NULL weather.  Columns of ``clean``
    named in ``carried`` follow those of the fact table.
    """
    return _with_account_and_weather(clean.join(merchants, "merchant_id"), accounts, weather, carried=carried)


def _with_account_and_weather(
    dining: DataFrame, accounts: DataFrame, weather: DataFrame, how: str = "inner", carried: Sequence[str] = ()
) -> DataFrame:
    """Fact rows from trades already joined to their dining terminal (stall, venue)."""
    trades = with_calendar(
        dining.select(
            "account_id",
            "merchant_id",
            "ts",
            cents_to_amount(F.col("amount_cents")).alias("amount"),
            "stall",
            "venue",
            *carried,
        )
    )
    joined = trades.join(F.broadcast(weather), "date", "left").join(accounts, "account_id", how)
    return joined.select(*FACT_COLUMNS, *carried)


def fact_table_from_raw(
    raw_trades: DataFrame,
    raw_accounts: DataFrame,
    raw_merchants: DataFrame,
    samples: DataFrame,
    as_of_year: int = 2032,
    keep_unknown_accounts: bool = False,
) -> DataFrame:
    """The whole merge from the raw feeds: validate, keep dining trades, deduplicate, join.

    The dining-terminal join runs before the deduplication shuffle, so
    non-dining and unknown-terminal rows never cross the network.  This gives
    the same rows as deduplicating first: the terminal is part of the trade
    key, and stall and venue depend on the terminal alone.  Few trades repeat, so they are dealt by
    key before they are compared: comparing them in the scan first would drop next to none.

    With ``keep_unknown_accounts``, transactions of accounts that are unknown or
    don't decode stay, with NULL attributes.
    """
    merchants = dining_merchants(raw_merchants)
    terminals = merchants.select("merchant_id")
    dining_trades = valid_deliveries(raw_trades).select(*TRADE_KEY).join(terminals, "merchant_id", "left_semi")
    return _with_account_and_weather(
        dining_trades.repartition(*TRADE_KEY).distinct().join(merchants, "merchant_id"),
        account_dimension(raw_accounts, as_of_year),
        daily_weather(samples),
        "left" if keep_unknown_accounts else "inner",
    )


def build_fact_table(spark: SparkSession, sources: Sources, as_of_year: int = 2032) -> DataFrame:
    """The merge over the feeds named by ``sources``."""
    return fact_table_from_raw(
        sources.trades(spark),
        sources.accounts(spark),
        sources.merchants(spark),
        sources.weather(spark),
        as_of_year,
    )


def orphan_trades(
    clean: DataFrame, raw_accounts: DataFrame, accounts: DataFrame, raw_merchants: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Clean trades the merge drops, counted by the first reason that applies.

    Reasons in order: 'unknown_account', 'undecodable_account',
    'non_dining_merchant', 'unknown_merchant'.  Each side is one key-unique
    flag table, so
    the trades take one join per dimension and every clean trade is
    classified once.
    """
    # One row per account of the file, flagged when it decodes; one per terminal, flagged when dining.
    account_flags = raw_accounts.select("account_id").distinct().join(
        accounts.select("account_id", F.lit(True).alias("_acc_good")), "account_id", "left"
    )
    merchant_flags = raw_merchants.select("merchant_id").distinct().join(
        merchants.select("merchant_id", F.lit(True).alias("_mer_dining")), "merchant_id", "left"
    ).withColumn("_mer_known", F.lit(True))
    flagged = clean.join(merchant_flags, "merchant_id", "left").join(
        account_flags.withColumn("_acc_known", F.lit(True)), "account_id", "left"
    )
    reason = (
        F.when(F.col("_acc_known").isNull(), F.lit("unknown_account"))
        .when(F.col("_acc_good").isNull(), F.lit("undecodable_account"))
        .when(F.col("_mer_known").isNotNull() & F.col("_mer_dining").isNull(), F.lit("non_dining_merchant"))
        .when(F.col("_mer_known").isNull(), F.lit("unknown_merchant"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(cents_to_amount(F.col("amount_cents"))).alias("total"),
        )
    )


def feed_reconciliation(raw_trades: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per arrival date, what became of every line: rejected, repeated, dropped by the merge or merged.

    ``accounts`` is :func:`account_dimension` and ``merchants`` :func:`dining_merchants`.  Of a trade's
    deliveries the earliest counts as first.  Lines are counted per trade and arrival date before
    anything else, so resends never gather in one task; rejected lines share one key per date.
    """
    valid = F.col("reason").isNull()
    lines = (
        validated_trades(raw_trades)
        .groupBy(
            *[F.when(valid, F.col(c)).alias(c) for c in TRADE_KEY],
            valid.alias("valid"),
            F.to_date("received_at").alias("received_date"),
        )
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    first_date = F.min("received_date").over(Window.partitionBy(*TRADE_KEY))
    first = F.when(F.col("valid") & (F.col("received_date") == first_date), 1).otherwise(0)
    judged = (
        lines.withColumn("first", first)
        .join(merchants.select("merchant_id", F.lit(1).alias("dining")), "merchant_id", "left")
        .join(accounts.select("account_id", F.lit(1).alias("known")), "account_id", "left")
        .withColumn("merged", F.when(F.col("dining").isNotNull() & F.col("known").isNotNull(), F.col("first")).otherwise(0))
    )
    total = F.sum(F.when(F.col("merged") == 1, cents_to_amount(F.col("amount_cents"))))
    return judged.groupBy("received_date").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("valid"), 0).otherwise(F.col("lines"))).alias("rejected"),
        F.sum(F.when(F.col("valid"), F.col("lines") - F.col("first")).otherwise(0)).alias("repeated"),
        F.sum(F.col("first") - F.col("merged")).alias("dropped"),
        F.sum("merged").alias("merged"),
        F.coalesce(total, F.lit(0)).cast("decimal(28,2)").alias("merged_total"),
    )


def monthly_living_cost(clean: DataFrame, accounts: DataFrame, raw_merchants: DataFrame) -> DataFrame:
    """Per account and month: dining and other spend, spend per dining day and the standing in the cohort.

    ``lower_pct`` is the percent of the cohort's accounts that spend less per
    dining day that month.  It is read off the distinct values of ``per_day``
    with their numbers of accounts, so no task orders a whole cohort.
    """
    dining = dining_merchants(raw_merchants).select("merchant_id", F.lit(True).alias("dining"))
    terminals = raw_merchants.select("merchant_id").distinct().join(dining, "merchant_id", "left")
    is_dining = F.col("dining").isNotNull()
    daily = (
        clean.join(terminals, "merchant_id")
        .groupBy("account_id", F.to_date("ts").alias("date"), is_dining.alias("is_dining"))
        .agg(F.sum(cents_to_amount(F.col("amount_cents"))).alias("total"))
    )
    spent = lambda which: F.coalesce(F.sum(F.when(which, F.col("total"))), F.lit(0)).cast("decimal(28,2)")
    monthly = (
        daily.groupBy("account_id", F.trunc("date", "month").alias("month"))
        .agg(
            spent(F.col("is_dining")).alias("dining_total"),
            spent(~F.col("is_dining")).alias("other_total"),
            F.count_if("is_dining").alias("dining_days"),
        )
        .join(accounts.select("account_id", cohort(F.col("student_type"), F.col("study_year")).alias("cohort")), "account_id")
        .withColumn(
            "per_day",
            F.when(F.col("dining_days") > 0, F.round(F.col("dining_total") / F.col("dining_days").cast("decimal(10,0)"), 2))
            .cast("decimal(28,2)"),
        )
    )
    monthly = monthly.checkpoint()  # one row per account and month, used twice below
    group = Window.partitionBy("month", "cohort")
    below = F.sum("n").over(group.orderBy("per_day").rowsBetween(Window.unboundedPreceding, -1))
    standing = (
        monthly.where(F.col("per_day").isNotNull())
        .groupBy("month", "cohort", "per_day")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "month", "cohort", "per_day",
            (F.lit(100.0) * F.coalesce(below, F.lit(0)) / F.sum("n").over(group)).alias("lower_pct"),
        )
    )
    return monthly.join(standing, ["month", "cohort", "per_day"], "left").select(
        "account_id", "month", "cohort", "dining_total", "other_total", "dining_days", "per_day", "lower_pct"
    )
