"""Meal sessions over the stream of fact rows.

An account's visits form one session while each follows the previous by at
most ``gap_minutes`` (exactly the gap stays in the session).  A session's
venue and date are those of its first visit.

Visits may arrive weeks late and then join sessions that looked complete, so
no watermark closes a session.  Instead every micro-batch is reduced to
partial sessions, which are appended to a table.  Partial sessions merge like
visits do: the sessions of the whole stream are those of all partial ones.
A partial session never crosses the end of a week, and a batch replayed after
a restart replaces its own rows.

Every so many batches all earlier ones are merged, so a reader meets one merged
table and the few batches since, however long the stream has run.  Batches that
were merged are not read again and may be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mensa.functions.calendar import week_start
from mensa.streaming.runs import start_batches

#: ``merchant_id`` and ``venue`` are those of the first visit.
PARTIAL_SESSIONS = (
    "account_id string, session_start timestamp_ntz, session_end timestamp_ntz, merchant_id string, venue int, "
    "visits bigint, total decimal(28,2)"
)


def _merged(parts: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Partial sessions of one key joined where the next starts within the gap of all before it.

    What came before the opening of a session and before that of the next differ by the session itself,
    so one sort serves the whole merge.
    """
    in_order = Window.partitionBy(*keys).orderBy("session_start", "merchant_id", "venue")
    so_far, whole = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.unboundedFollowing))
    sums = {"end": F.max("session_end"), "visits": F.sum("visits"), "total": F.sum("total")}
    summed = parts.withColumns(
        {f"_{name}_{k}": s.over(w) for name, s in sums.items() for k, w in (("before", so_far), ("all", whole))}
    )
    opens = F.col("session_start") > F.col("_end_before") + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    until = {name: F.coalesce(F.lead(f"_{name}_before").over(in_order), F.col(f"_{name}_all")) for name in sums}
    return summed.where(F.col("_end_before").isNull() | opens).select(
        "account_id",
        "session_start",
        until["end"].alias("session_end"),
        "merchant_id",
        "venue",
        (until["visits"] - F.coalesce("_visits_before", F.lit(0))).alias("visits"),
        (until["total"] - F.coalesce("_total_before", F.lit(0))).cast("decimal(28,2)").alias("total"),
    )


def merge_sessions(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Whole sessions from partial ones, none of which crosses the end of a week.

    They are merged within each account's weeks first, so a very busy account is spread over many tasks.
    Only sessions within the gap of a week's start or end can go on in another week and move again.
    """
    weekly, gap = partial_sessions(parts, gap_minutes), F.expr(f"INTERVAL {gap_minutes} MINUTES")
    week = week_start(F.col("session_start")).cast("timestamp_ntz")
    at_edge = (F.col("session_start") <= week + gap) | (F.col("session_end") + gap >= week + F.expr("INTERVAL 7 DAYS"))
    return weekly.where(~at_edge).unionByName(_merged(weekly.where(at_edge), ["account_id"], gap_minutes))


def partial_sessions(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Partial sessions merged within each account's weeks."""
    # Explicit: rows that a join has already dealt by account alone would keep that partitioning.
    dealt = parts.withColumn("_week", week_start(F.col("session_start"))).repartition("account_id", "_week")
    return _merged(dealt, ["account_id", "_week"], gap_minutes)


def sessions_of_visits(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Partial sessions of fact rows: each visit is a session of its own, merged within the account's weeks."""
    visits = rows.select("account_id", "ts", "merchant_id", "venue", "amount", week_start(F.col("ts")).alias("_week"))
    alone = visits.repartition("account_id", "_week").select(
        "account_id",
        "_week",
        F.col("ts").alias("session_start"),
        F.col("ts").alias("session_end"),
        "merchant_id",
        "venue",
        F.lit(1).cast("bigint").alias("visits"),
        F.col("amount").alias("total"),
    )
    return _merged(alone, ["account_id", "_week"], gap_minutes)


def start_meal_session_stream(
    rows: DataFrame,
    sessions_path: str,
    checkpoint: str,
    gap_minutes: int = 30,
    available_now: bool = True,
    merge_every: int = 60,
) -> StreamingQuery:
    """Append each micro-batch's partial sessions to the table at ``sessions_path``.

    Batches are merged each time ``merge_every`` more have come.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = sessions_of_visits(batch, gap_minutes)
        parts.write.mode("overwrite").parquet(f"{sessions_path}/batch={batch_id}")
        if batch_id % merge_every == 0:
            earlier = _stored(spark, sessions_path, batch_id) if batch_id else parts.limit(0)
            partial_sessions(earlier, gap_minutes).write.mode("overwrite").parquet(f"{sessions_path}/before={batch_id}")
            # Written last: it marks the merged table as complete.
            spark.range(1).write.mode("overwrite").parquet(f"{sessions_path}/merged/before={batch_id}")

    return start_batches(rows, append, checkpoint, available_now)


def _stored(spark: SparkSession, sessions_path: str, until: int | None = None) -> DataFrame:
    """Partial sessions of all batches (before ``until``): the last merged table and the batches since."""
    merges = spark.read.schema("id bigint, before bigint").parquet(f"{sessions_path}/merged")
    if until is not None:
        merges = merges.where(F.col("before") < until)
    merged = merges.agg(F.max("before")).first()[0]
    batches = spark.read.schema(f"{PARTIAL_SESSIONS}, batch bigint").option("basePath", sessions_path)
    since = batches.parquet(f"{sessions_path}/batch=*").where(F.col("batch") >= merged)
    if until is not None:
        since = since.where(F.col("batch") < until)
    return spark.read.schema(PARTIAL_SESSIONS).parquet(f"{sessions_path}/before={merged}").unionByName(since.drop("batch"))


def current_sessions(spark: SparkSession, sessions_path: str, gap_minutes: int = 30) -> DataFrame:
    """The sessions of all visits received so far."""
    return merge_sessions(_stored(spark, sessions_path), gap_minutes)


def meals_by_venue_day(sessions: DataFrame) -> DataFrame:
    """Per (venue, date) of the sessions' first visits: sessions, visits and spend."""
    return sessions.groupBy("venue", F.to_date("session_start").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("visits").alias("visits"),
        F.sum("total").cast("decimal(28,2)").alias("total"),
    )
