"""Dense grids, pivots and trees for charting.

All inputs here are aggregated reports whose size is bounded by the domains
(venues, stalls, dates, slots), never by the trade volume.  Pivots are given
their value lists explicitly, so Spark does not run a job to discover them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensa.functions.calendar import slot_label
from mensa.functions.filters import in_slot_ranges, in_venues
from mensa.operators.dimensions import DINING_VENUES
from mensa.operators.spend import (
    distinct_over,
    n_transactions,
    spend_by_venue_date,
    spend_by_venue_slot,
    spend_by_venue_weekday,
)


def zero_total() -> F.Column:
    return F.lit(0).cast("decimal(28,2)")


def int_domain(spark: SparkSession, name: str, values: Sequence[int]) -> DataFrame:
    """One-column table of the given integers (a small, fixed domain)."""
    return spark.createDataFrame([(int(v),) for v in values], f"{name} int")


def date_series(tx: DataFrame, venues: Sequence[int] = DINING_VENUES) -> DataFrame:
    """One row per date with n_k, total_k and mean_k for each venue k, 0 when absent."""
    daily = spend_by_venue_date(tx)
    wide = daily.groupBy("date").pivot("venue", list(venues)).agg(
        F.first("n").alias("n"), F.first("total").alias("total"), F.first("mean").alias("mean")
    )
    zeros = {"n": F.lit(0).cast("bigint"), "total": zero_total(), "mean": F.lit(0.0)}
    cols = [F.col("date")]
    for m, zero in zeros.items():
        cols += [F.coalesce(F.col(f"`{v}_{m}`"), zero).alias(f"{m}_{v}") for v in venues]
    return wide.select(*cols)


def slot_grid(spark: SparkSession, venues: Sequence[int], ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """Every (venue, slot) of the venues and inclusive slot ranges."""
    slots = sorted({s for lo, hi in ranges for s in range(lo, hi + 1)})
    return spark.createDataFrame([(int(v), s) for v in venues for s in slots], "venue int, slot int")


def slot_profile(
    tx: DataFrame,
    ranges: Sequence[tuple[int, int]] = ((37, 92),),
    venues: Sequence[int] = DINING_VENUES,
) -> DataFrame:
    """Venue by 10-minute slot, zero-filled and cut to ``ranges`` (inclusive)."""
    grid = slot_grid(tx.sparkSession, venues, ranges)
    cells = spend_by_venue_slot(tx.where(in_slot_ranges(ranges) & in_venues(venues)))
    return grid.join(cells, ["venue", "slot"], "left").select(
        "venue",
        "slot",
        slot_label(F.col("slot")).alias("label"),
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
        F.coalesce("total", zero_total()).alias("total"),
        F.coalesce("mean", F.lit(0.0)).alias("mean"),
    )


def weekday_matrix(tx: DataFrame, venues: Sequence[int] = DINING_VENUES) -> DataFrame:
    """Weekday (0 Monday .. 6 Sunday) by venue counts, zero-filled, exactly 7 rows."""
    counts = spend_by_venue_weekday(tx)
    wide = counts.groupBy("weekday").pivot("venue", list(venues)).agg(F.first("n"))
    days = int_domain(tx.sparkSession, "weekday", range(7))
    return days.join(wide, "weekday", "left").select(
        "weekday", *[F.coalesce(F.col(f"`{v}`"), F.lit(0).cast("bigint")).alias(f"n_{v}") for v in venues]
    )


def transition_matrix(transitions: DataFrame, spark: SparkSession, states: Sequence[int] = DINING_VENUES) -> DataFrame:
    """Square venue transition counts: one row per source, ``to_k`` columns, zero-filled."""
    wide = transitions.groupBy("src").pivot("dst", list(states)).agg(F.first("n"))
    rows = int_domain(spark, "src", states)
    return rows.join(wide, "src", "left").select(
        "src", *[F.coalesce(F.col(f"`{v}`"), F.lit(0).cast("bigint")).alias(f"to_{v}") for v in states]
    )


def stall_transition_matrix(transitions: DataFrame, venue: int) -> DataFrame:
    """Stall-to-stall counts of next visits inside ``venue``, one row per ordered pair of its stalls.

    ``transitions`` has every visit as a source (:func:`mensa.operators.behavior.stall_edges`), so its
    sources name all stalls.  Each stall takes the list of them: stalls of one venue are few.
    """
    inside = transitions.where(F.col("src_venue") == venue)
    per_stall = inside.groupBy("src_stall").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("dst_venue") == venue, F.struct("dst_stall", "n")))
        ).alias("next")
    )
    stalls = F.collect_list("src_stall").over(Window.partitionBy())
    pairs = per_stall.withColumn("_stalls", stalls).select("src_stall", "next", F.explode("_stalls").alias("dst_stall"))
    return pairs.select(
        "src_stall", "dst_stall", F.coalesce(F.col("next")[F.col("dst_stall")], F.lit(0).cast("bigint")).alias("n")
    )


def hierarchy_nodes(tx: DataFrame, n_days: int | None = None) -> DataFrame:
    """Nodes of the campus -> venue -> stall tree with average daily traffic.

    Root: id 0, depth 0, category 2, value 5.  Venues in code order get ids
    1.., value = traffic div 3.  Stalls, ordered by (venue, stall name by code
    point), continue the ids with value = traffic.  One numbering window runs
    over one row per venue and stall.
    """
    spark = tx.sparkSession
    daily = tx.groupBy("venue", "stall", "date").agg(n_transactions(tx).alias("n"))
    if n_days is None:
        rank, days = distinct_over("date")
        daily = daily.select("*", rank).select("*", days)
    else:
        daily = daily.withColumn("n_distinct", F.lit(n_days).cast("bigint"))
    levels = F.array(
        F.struct(F.lit(1).alias("depth"), F.lit(None).cast("string").alias("stall")),
        F.struct(F.lit(2).alias("depth"), F.col("stall")),
    )
    traffic = (
        daily.select("venue", "n", "n_distinct", F.inline(levels))
        .groupBy("depth", "venue", "stall")
        .agg(F.sum("n").alias("n"), F.max("n_distinct").alias("days"))
        .select("depth", "venue", "stall", F.expr("n div days").alias("traffic"))
    )
    numbered = traffic.withColumn(
        "id", F.row_number().over(Window.orderBy("depth", "venue", "stall")).cast("int")
    )
    # A venue comes before its stalls, so its number is the smallest of theirs.
    nodes = numbered.withColumn("venue_id", F.min("id").over(Window.partitionBy("venue"))).select(
        "id",
        F.when(F.col("depth") == 1, F.lit(0)).otherwise(F.col("venue_id")).alias("parent_id"),
        "depth",
        F.when(F.col("depth") == 1, F.lit(1)).otherwise(F.lit(0)).alias("category"),
        "venue",
        "stall",
        "traffic",
        F.when(F.col("depth") == 1, F.expr("traffic div 3")).otherwise(F.col("traffic")).alias("value"),
    )
    root = spark.range(1).select(
        F.lit(0).alias("id"), F.lit(None).cast("int").alias("parent_id"), F.lit(0).alias("depth"),
        F.lit(2).alias("category"), F.lit(None).cast("int").alias("venue"),
        F.lit(None).cast("string").alias("stall"), F.lit(None).cast("bigint").alias("traffic"),
        F.lit(5).cast("bigint").alias("value"),
    )
    return root.unionByName(nodes)


def hierarchy_edges(nodes: DataFrame) -> DataFrame:
    """Parent -> child links of the tree, weight 1; one per non-root node."""
    return nodes.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("source"), F.col("id").alias("target"), F.lit(1).alias("weight")
    )


def chart_series_export(tx: DataFrame, venues: Sequence[int] = DINING_VENUES) -> DataFrame:
    """Per venue and measure: all dates ascending and the venue's values on them.

    The series length is the number of dates, bounded by the calendar, so
    collecting one series per group is safe at any trade volume.
    """
    wide = date_series(tx, venues)
    stacked = wide.select(
        "date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(v).alias("venue"), F.lit(m).alias("measure"), F.col(f"{m}_{v}").cast("double").alias("value"))
                    for v in venues
                    for m in ("n", "total", "mean")
                ]
            )
        ).alias("p"),
    ).select("date", "p.*")
    series = stacked.groupBy("venue", "measure").agg(
        F.array_sort(F.collect_list(F.struct("date", "value"))).alias("s")
    )
    return series.select(
        "venue",
        "measure",
        F.transform("s", lambda x: x["date"]).alias("dates"),
        F.transform("s", lambda x: x["value"]).alias("values"),
    )
