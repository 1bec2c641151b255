"""Writers for the fact table and for small reports.

The fact table is written as Parquet partitioned by date, so date filters prune
whole directories.  Reports are aggregated results: they are small by
construction and are written as one sorted tab-separated file, the format the
chart-preparation tools consume.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mensa.sources.schemas import FACT_TABLE


def write_fact_table(tx: DataFrame, path: str, mode: str = "overwrite", replace: str = "all", by_date: bool = False) -> None:
    """Write the fact table as Parquet partitioned by ``date`` (by default replacing any old copy).

    With ``replace="dates"`` only the dates in ``tx`` are replaced.  With ``by_date`` the rows already lie
    by date, as those of a stored fact table do, and are not dealt anew.

    The ``rebalance`` hint lets adaptive execution shape the write: a busy
    day is split over several tasks and quiet days share one, so files come
    out near the advisory partition size without a sampling pass over the data.
    """
    overwrite = "dynamic" if replace == "dates" else "static"
    rows = tx if by_date else tx.hint("rebalance", "date")
    rows.write.mode(mode).option("partitionOverwriteMode", overwrite).partitionBy("date").parquet(path)


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact table written by :func:`write_fact_table` in its column order."""
    df = spark.read.schema(FACT_TABLE).parquet(path)
    return df.select(*[f.name for f in FACT_TABLE.fields])


def write_report(df: DataFrame, path: str, order: Sequence[str | Column], *figures: Column) -> dict[str, Any]:
    """Write a small report as a single tab-separated file sorted by ``order``.

    Only for aggregated results: everything passes through one task.  The sort
    runs after the repartition so the file order is the requested one.

    ``figures`` are named aggregates over the report; they are taken while its
    file is written and returned by name.  The last step takes them, so a step
    before it that runs again counts nothing twice.
    """
    rows, seen = df.repartition(1).sortWithinPartitions(*order), Observation()
    if figures:
        rows = rows.observe(seen, *figures)
    (
        rows.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return seen.get if figures else {}


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a report written by :func:`write_report` with its schema."""
    return spark.read.schema(schema).option("sep", "\t").option("header", True).csv(path)


def write_json_lines(df: DataFrame, path: str, order: Sequence[str | Column]) -> None:
    """Write a small result as one JSON-lines file sorted by ``order``."""
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").json(path)


def write_rows(df: DataFrame, path: str) -> None:
    """Write rows as Parquet, replacing any old copy (quarantine folders and the like)."""
    df.write.mode("overwrite").parquet(path)


def literal_order(column: str, values: Sequence) -> Column:
    """Sort key that follows a given value order (for example a venue display order)."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), F.col(column))
