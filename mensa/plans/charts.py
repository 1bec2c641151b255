"""The data behind every chart of the report site, as one long table of plotted points."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.operators import behavior, reshape, spend, weather
from mensa.operators.dimensions import DINING_VENUES
from mensa.sources.writers import read_fact_table, write_rows

POINTS = "chart string, series string, x string, measure string, y double"
_SPEND = ("n", "total", "mean")
_DEMAND = ("avg_daily_n", "avg_daily_total")

#: Of one source row: the series, the place on the x axis, the measure and its value.
Point = tuple[Column, Column, str, Column]


def _measures(series: Column | str | None, x: str, measures: tuple[str, ...]) -> Iterator[Point]:
    series = F.lit("") if series is None else F.col(series) if isinstance(series, str) else series
    return ((series, F.col(x), m, F.col(m)) for m in measures)


def _points(chart: str, source: DataFrame, points: Iterator[Point]) -> DataFrame:
    entries = [
        F.struct(
            F.coalesce(series.cast("string"), F.lit("")).alias("series"),
            x.cast("string").alias("x"),
            F.lit(measure).alias("measure"),
            y.cast("double").alias("y"),
        )
        for series, x, measure, y in points
    ]
    return source.select(F.lit(chart).alias("chart"), F.inline(F.array(*entries)))


def chart_points(cells: DataFrame, edges: DataFrame, sites: DataFrame) -> DataFrame:
    """``chart, series, x, measure, y`` of all eleven charts.

    ``cells`` is the condensed fact table (:func:`mensa.operators.spend.condensed`) and ``edges`` the
    counts of next visits between stalls (:func:`mensa.operators.behavior.stall_edges`).  Charts without
    series have an empty one.
    """
    spark, venues = cells.sparkSession, [(v, F.lit(v)) for v in DINING_VENUES]
    stalls = behavior.stall_transitions_from_edges(edges)
    moves = stalls.groupBy(F.col("src_venue").alias("src"), F.col("dst_venue").alias("dst")).agg(F.sum("n").alias("n"))
    counter = F.concat_ws("/", F.col("venue").cast("string"), F.col("stall"))
    charts = {
        "timeline": (reshape.date_series(cells), ((s, F.col("date"), m, F.col(f"{m}_{v}")) for v, s in venues for m in _SPEND)),
        "slots": (reshape.slot_profile(cells), _measures("venue", "label", _SPEND)),
        "radar": (reshape.weekday_matrix(cells), ((s, F.col("weekday"), "n", F.col(f"n_{v}")) for v, s in venues)),
        "chord": (reshape.transition_matrix(moves, spark), ((F.col("src"), to, "n", F.col(f"to_{v}")) for v, to in venues)),
        "tree": (reshape.hierarchy_nodes(cells), _measures("parent_id", "id", ("value",))),
        "scatter": (behavior.price_and_stay(behavior.stall_stay_stats(edges)), _measures("venue", "stall", ("price", "stay_pct"))),
        "cohorts": (spend.cohort_share(cells), _measures("venue", "cohort", ("pct",))),
        "genders": (spend.gender_share(cells), _measures(counter, "gender", ("pct",))),
        "temp": (weather.demand_by_temp(cells), _measures(None, "band", _DEMAND)),
        "rain": (weather.demand_by_rain(cells), _measures(None, "band", _DEMAND)),
        "heat": (spend.venue_heat(cells, sites), _measures(None, "venue", ("weight",))),
    }
    parts = [_points(name, source, points) for name, (source, points) in charts.items()]
    points = parts[0]
    for part in parts[1:]:
        points = points.union(part)
    return points


def chart_data_job(spark: SparkSession, facts: DataFrame, sites: DataFrame, out: str) -> DataFrame:
    """Prepare the data of all charts in one run and write one JSON file per chart.

    The facts are built once, into ``out/transactions``, and read whole, so they need no order by date.  Two small aggregates of them feed every
    chart.  Files go to ``out/charts/chart=<name>``; the points are returned as read back.
    """
    write_rows(facts, f"{out}/transactions")
    tx = read_fact_table(spark, f"{out}/transactions")
    cells = spend.condensed(tx).checkpoint()
    edges = behavior.stall_edges(behavior.stall_visits(tx)).checkpoint()
    points = chart_points(cells, edges, sites)
    # A chart's points come to one task, which writes them as one file.
    ordered = points.repartition("chart").sortWithinPartitions("chart", "series", "x", "measure")
    ordered.write.mode("overwrite").partitionBy("chart").json(f"{out}/charts")
    return spark.read.schema(POINTS).json(f"{out}/charts").select("chart", "series", "x", "measure", "y")
