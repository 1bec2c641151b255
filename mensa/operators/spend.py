"""Traffic and spend reports over the transaction fact table.

"Traffic" is the number of transactions, never distinct people.  Every report
is one grouped aggregation with partial (map-side) aggregation, so the shuffle
carries at most one row per key and task regardless of how hot a key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mensa.functions.calendar import weekday
from mensa.functions.codes import cohort


#: What the spend, weather and chart reports group by.
DIMENSIONS = ("venue", "stall", "date", "slot", "day_type", "gender", "student_type", "study_year", "temp", "rain")


def condensed(tx: DataFrame) -> DataFrame:
    """``tx`` with one row for all transactions that the reports can't tell apart.

    ``transactions`` counts them and ``amount`` is their sum.  Its size is bounded by the dimensions'
    values, not by the trades.  Reports that count with :func:`n_transactions` take either form.
    """
    return tx.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("amount"))


def n_transactions(tx: DataFrame) -> F.Column:
    """The number of transactions behind a group of rows of ``tx``, condensed or not."""
    return F.sum("transactions") if "transactions" in tx.columns else F.count(F.lit(1))


def spend_summary(tx: DataFrame, keys: Sequence[str | F.Column]) -> DataFrame:
    """Count, exact total and mean amount per key: columns keys..., n, total, mean."""
    return (
        tx.groupBy(*keys)
        .agg(n_transactions(tx).alias("n"), F.sum("amount").alias("total"))
        .withColumn("mean", F.col("total").cast("double") / F.col("n"))
    )


def with_cohort(tx: DataFrame) -> DataFrame:
    """Add the student cohort: U1..U4, M, P or W."""
    return tx.withColumn("cohort", cohort(F.col("student_type"), F.col("study_year")))


def spend_by_venue(tx: DataFrame) -> DataFrame:
    """Count, total and mean spend per venue."""
    return spend_summary(tx, ["venue"])


def spend_by_stall(tx: DataFrame) -> DataFrame:
    """Count, total and mean spend per stall (venue, stall); the mean is the stall's typical price."""
    return spend_summary(tx, ["venue", "stall"])


def spend_by_venue_date(tx: DataFrame) -> DataFrame:
    """Daily count, total and mean spend per venue: the timeline."""
    return spend_summary(tx, ["venue", "date"])


def spend_by_venue_weekday(tx: DataFrame) -> DataFrame:
    """Count, total and mean spend per venue and weekday (0 Monday .. 6 Sunday)."""
    return spend_summary(tx.withColumn("weekday", weekday(F.col("date"))), ["venue", "weekday"])


def spend_by_venue_slot(tx: DataFrame) -> DataFrame:
    """Count, total and mean spend per venue and 10-minute slot, all dates pooled."""
    return spend_summary(tx, ["venue", "slot"])


def spend_by_venue_day_type(tx: DataFrame) -> DataFrame:
    """Count, total and mean spend per venue on workdays ('WD') and weekends ('WE')."""
    return spend_summary(tx, ["venue", "day_type"])


def spend_by_gender_venue(tx: DataFrame) -> DataFrame:
    """Count, total and mean spend per gender and venue."""
    return spend_summary(tx, ["gender", "venue"])


def spend_by_gender_stall(tx: DataFrame) -> DataFrame:
    """Count, total and mean spend per gender and stall."""
    return spend_summary(tx, ["gender", "venue", "stall"])


def spend_by_cohort_venue(tx: DataFrame) -> DataFrame:
    """Count, total and mean spend per cohort (U1..U4, M, P, W) and venue."""
    return spend_summary(with_cohort(tx), ["cohort", "venue"])


def spend_by_cohort_stall(tx: DataFrame) -> DataFrame:
    """Count, total and mean spend per cohort and stall."""
    return spend_summary(with_cohort(tx), ["cohort", "venue", "stall"])


def spend_rollup_venue_stall(tx: DataFrame) -> DataFrame:
    """Stall (level 2), venue (level 1) and campus (level 0) totals in one aggregation."""
    return (
        tx.rollup("venue", "stall")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("total"),
            F.grouping_id().alias("_gid"),
        )
        .select(
            (F.lit(2) - F.col("_gid").bitwiseAND(1) - F.shiftright("_gid", 1)).cast("int").alias("level"),
            "venue",
            "stall",
            "n",
            "total",
            (F.col("total").cast("double") / F.col("n")).alias("mean"),
        )
    )


def distinct_over(column: str, by: Sequence[str] = ()) -> list[F.Column]:
    """Two steps that count the distinct values of ``column`` per ``by``: a rank, then its maximum ``n_distinct``.

    For aggregated rows only, as each group is ordered in one task.
    """
    ranked = F.dense_rank().over(Window.partitionBy(*by).orderBy(column)).alias("_rank")
    return [ranked, F.max("_rank").over(Window.partitionBy(*by)).cast("bigint").alias("n_distinct")]


def avg_daily_traffic(tx: DataFrame, keys: Sequence[str], n_days: int | None = None) -> DataFrame:
    """Count per key and count div one shared day count (default: distinct dates of ``tx``).

    Both come from one pass: rows are counted per key and date, and the days
    are then numbered over that aggregate, which is bounded by the calendar.
    """
    daily = tx.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("n"))
    if n_days is None:
        rank, days = distinct_over("date")
        daily = daily.select("*", rank).select("*", days)
    else:
        daily = daily.withColumn("n_distinct", F.lit(n_days).cast("bigint"))
    counts = daily.groupBy(*keys).agg(F.sum("n").alias("n"), F.max("n_distinct").alias("days"))
    return counts.select(*keys, "n", F.expr("n div days").alias("avg_daily_n"))


def avg_daily_traffic_venue(tx: DataFrame, n_days: int | None = None) -> DataFrame:
    """Transactions per venue and their average per day over the shared day count."""
    return avg_daily_traffic(tx, ["venue"], n_days)


def avg_daily_traffic_stall(tx: DataFrame, n_days: int | None = None) -> DataFrame:
    """Transactions per stall and their average per day over the shared day count."""
    return avg_daily_traffic(tx, ["venue", "stall"], n_days)


def avg_slot_traffic(tx: DataFrame) -> DataFrame:
    """Per (venue, slot): rows, days with a row in that cell, and rows div those days.

    Counted from a (venue, slot, date) pre-aggregate, so the distinct count
    never needs the raw rows of a cell in one place.
    """
    cells = tx.groupBy("venue", "slot", "date").agg(F.count(F.lit(1)).alias("n"))
    return (
        cells.groupBy("venue", "slot")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("active_days"))
        .withColumn("avg_n", F.expr("n div active_days"))
    )


def share_of(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add pct = 100 * n / (sum of n over ``by``); ``df`` is an aggregated report."""
    w = Window.partitionBy(*by)
    return df.withColumn("pct", F.lit(100.0) * F.col("n") / F.sum("n").over(w))


def cohort_share(tx: DataFrame) -> DataFrame:
    """Each cohort's percent of a venue's transactions (W kept, unrounded)."""
    return share_of(spend_by_cohort_venue(tx), ["venue"]).select("venue", "cohort", "n", "pct")


def gender_share(tx: DataFrame) -> DataFrame:
    """Female and male percent of each stall's transactions."""
    return share_of(spend_by_gender_stall(tx), ["venue", "stall"]).select(
        "venue", "stall", "gender", "n", "pct"
    )


def top_stalls_per_venue(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest stalls of each venue: by n, then total, descending, then name."""
    w = Window.partitionBy("venue").orderBy(F.desc("n"), F.desc("total"), F.asc("stall"))
    return (
        spend_by_stall(tx)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("venue", "rank", "stall", "n", "total")
    )


def daily_series_markers(tx: DataFrame) -> DataFrame:
    """Per venue: busiest and quietest day (earliest on ties), mean daily count, days."""
    daily = spend_by_venue_date(tx)
    return daily.groupBy("venue").agg(
        F.max("n").alias("max_n"),
        F.min_by("date", F.struct(F.negative("n"), F.col("date"))).alias("max_date"),
        F.min("n").alias("min_n"),
        F.min_by("date", F.struct(F.col("n"), F.col("date"))).alias("min_date"),
        F.avg("n").alias("mean_n"),
        F.count(F.lit(1)).alias("days"),
    )


def _by_account_day(tx: DataFrame) -> DataFrame:
    """``tx`` dealt by account and day.

    Rows that a join has dealt by account alone would stay so in a grouping by account, and the join could
    not split a very busy account.
    """
    return tx.repartition("account_id", "date")


def active_accounts_by_venue_day(tx: DataFrame) -> DataFrame:
    """Distinct accounts and rows per (venue, date).

    Two-level aggregation: first to (venue, date, account), then a count.
    """
    visits = _by_account_day(tx.select("venue", "date", "account_id"))
    per_account = visits.groupBy("venue", "date", "account_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_account.groupBy("venue", "date").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("rows").alias("n")
    )


def approx_active_accounts_by_venue_day(tx: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct accounts per (venue, date) with HyperLogLog++, exact rows.

    The sketch state is fixed-size per group, so the aggregation is cheap and
    skew-proof at any scale; ``rsd`` is the target relative standard deviation.
    """
    return tx.groupBy("venue", "date").agg(
        F.approx_count_distinct("account_id", rsd).alias("accounts"),
        F.count(F.lit(1)).alias("n"),
    )


def approx_stall_price_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile amount per stall, exact row count.

    ``percentile_approx`` keeps a bounded summary per group; with the default
    accuracy the rank error is at most n / accuracy.
    """
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        tx.groupBy("venue", "stall")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "venue",
            "stall",
            "n",
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        )
    )


def account_visit_profile(tx: DataFrame) -> DataFrame:
    """Per account: visits, spend, venues used, favourite venue and its share, first and last visit.

    Aggregated first within each account's days, then per (account, venue) -- at
    most seven rows per account -- and then per account, so no task holds all
    visits of the busiest one.
    """
    visits = _by_account_day(tx.select("account_id", "date", "venue", "amount", "ts"))
    per_venue = visits.groupBy("account_id", "venue").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_venue.groupBy("account_id").agg(
        F.sum("n").alias("visits"),
        F.sum("total").cast("decimal(28,2)").alias("total"),
        F.count(F.lit(1)).alias("venues"),
        F.min_by("venue", F.struct(F.negative("n"), F.col("venue"))).alias("favourite_venue"),
        (F.max("n") / F.sum("n")).cast("double").alias("favourite_share"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def venue_heat(tx: DataFrame, sites: DataFrame) -> DataFrame:
    """Traffic weight at each venue's coordinates, 100 for the busiest venue.

    The per-venue counts are a tiny aggregate; the max is taken over it with an
    unpartitioned window, which is safe because the input is one row per venue.
    """
    counts = tx.groupBy("venue").agg(n_transactions(tx).alias("n"))
    located = counts.join(
        sites.select(F.col("venue_code").alias("venue"), "lng", "lat"), "venue"
    )
    return located.select(
        "venue",
        "lng",
        "lat",
        "n",
        (F.lit(100.0) * F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"),
    )


def weekday_slot_traffic(tx: DataFrame) -> DataFrame:
    """Per (venue, weekday, slot): rows, the dates of that weekday in ``tx`` and rows per such date.

    The divisor is shared by all venues and slots of a weekday (dates with
    any transaction), so quiet cells average down rather than up.
    """
    daily = tx.groupBy("venue", "slot", "date").agg(F.count(F.lit(1)).alias("n"))
    rank, days = distinct_over("date", ["weekday"])
    dated = daily.withColumn("weekday", weekday(F.col("date"))).select("*", rank).select("*", days)
    return (
        dated.groupBy("venue", "weekday", "slot")
        .agg(F.sum("n").alias("n"), F.max("n_distinct").alias("days"))
        .withColumn("avg_n", F.col("n") / F.col("days"))
    )


def cohort_venue_preference(tx: DataFrame) -> DataFrame:
    """Each venue's percent of a cohort's transactions: where each cohort prefers to eat."""
    return share_of(spend_by_cohort_venue(tx), ["cohort"]).select("cohort", "venue", "n", "pct")


def daily_account_sketches(tx: DataFrame, precision: int = 12) -> DataFrame:
    """``venue, date, accounts``: a sketch of the distinct accounts per venue and date; venue 0 is the whole campus.

    A sketch takes 2**precision bytes at most, however many accounts it has seen, and sketches of any
    dates can be merged.  Estimates are within 10 percent, with the default precision mostly within 2.
    """
    venues = tx.groupBy("venue", "date").agg(F.hll_sketch_agg("account_id", F.lit(precision)).alias("accounts"))
    campus = venues.groupBy("date").agg(F.hll_union_agg("accounts").alias("accounts"))
    return venues.union(campus.select(F.lit(0).alias("venue"), "date", "accounts"))


def rolling_active_accounts(sketches: DataFrame, periods: Sequence[int] = (7, 30)) -> DataFrame:
    """Per venue and calendar date, the estimated distinct accounts of the last days, itself included.

    Works on stored :func:`daily_account_sketches` alone.  Every date from the first to the last is
    listed for every venue; near the start a period holds the dates there are.
    """
    most = max(periods)
    ends = sketches.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = ends.select(F.explode(F.sequence("first", "last")).alias("date"))
    grid = sketches.select("venue").distinct().crossJoin(days)  # venues by calendar days
    reach = sketches.select("venue", "accounts", F.posexplode(F.sequence("date", F.date_add("date", most - 1))).alias("age", "date"))

    def estimate(period: int) -> F.Column:
        union = F.hll_union_agg(F.when(F.col("age") < period, F.col("accounts")))
        return F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).cast("bigint").alias(f"accounts_{period}")

    return grid.join(reach, ["venue", "date"], "left").groupBy("venue", "date").agg(*map(estimate, periods))
