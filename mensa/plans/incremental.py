"""Incremental maintenance of the fact table and of the account dimension.

``merge_trade_batch`` is the unit of work shared by the batch-incremental job
and the streaming sink: it validates one batch of raw trade rows, writes the
batch's rejects to its own quarantine folder (so a rerun replaces rather than
repeats them), enriches the valid rows and appends only trade keys the fact
table does not hold yet.  Because the anti-join is by key, rerunning a batch
or receiving a resend days later never adds a second row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from mensa.operators.dimensions import account_dimension, latest_by_key
from mensa.operators.enrich import enrich_transactions
from mensa.operators.trades import TRADE_KEY, trade_rejects, valid_deliveries
from mensa.sources.readers import Sources
from mensa.sources.schemas import CARD_ACCOUNTS, FACT_COLUMNS, FACT_TABLE, schema
from mensa.sources.writers import write_fact_table, write_rows

FACT_KEY = ["date", "account_id", "merchant_id", "ts", "amount"]


def stored_table(spark: SparkSession, path: str, struct: StructType) -> DataFrame | None:
    """The table at ``path`` read with ``struct``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(struct).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_trade_batch(
    spark: SparkSession,
    batch: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    weather: DataFrame,
    fact_path: str,
    quarantine_path: str,
    batch_id: int | str,
) -> None:
    """Merge one batch of raw trade rows into the fact table at ``fact_path``.

    ``accounts``, ``merchants`` and ``weather`` are the decoded account
    dimension, dining terminals and daily weather.  The batch's trade keys are
    checkpointed and compared with the fact rows of the dates they touch (the table
    is partitioned by date, so the scan is pruned); only new trades are enriched.
    """
    write_rows(trade_rejects(batch), f"{quarantine_path}/batch={batch_id}")
    terminals = merchants.select("merchant_id")
    clean = valid_deliveries(batch).select(*TRADE_KEY).join(terminals, "merchant_id", "left_semi").dropDuplicates(TRADE_KEY)
    existing = stored_table(spark, fact_path, FACT_TABLE)
    if existing is not None:
        clean = clean.checkpoint()
        # The dates a batch touches are bounded by the calendar; naming them prunes the scan.
        dates = [r["date"] for r in clean.select(F.to_date("ts").alias("date")).distinct().collect()]
        cents = (F.col("amount") * 100).cast("bigint").alias("amount_cents")
        current = existing.where(F.col("date").isin(dates)).select("account_id", "merchant_id", "ts", cents)
        clean = clean.join(current, TRADE_KEY, "left_anti")
    new_rows = enrich_transactions(clean, accounts, merchants, weather)
    write_fact_table(new_rows.select(*FACT_COLUMNS), fact_path, mode="append")


PROGRESS = "batch_id STRING"


def committed_batches(spark: SparkSession, state_path: str) -> set[str]:
    """Batch ids recorded as merged in ``state_path``."""
    done = stored_table(spark, f"{state_path}/progress", schema(PROGRESS))
    return set() if done is None else {r["batch_id"] for r in done.collect()}


def commit_batch(spark: SparkSession, state_path: str, batch_id: str) -> None:
    """Record ``batch_id`` as merged (a one-row append; Spark commits it atomically)."""
    spark.createDataFrame([(batch_id,)], schema(PROGRESS)).write.mode("append").parquet(f"{state_path}/progress")


def arrival_batches(trades: DataFrame, width: str = "7 days") -> list[tuple[str, object, object]]:
    """Half-open ``received_at`` ranges of the given width covering the feed.

    Only the feed's earliest and latest arrival are fetched (one aggregate
    row); the ranges are then laid out on the driver.
    """
    row = trades.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    step = F.expr(f"INTERVAL {width}")
    spark = trades.sparkSession
    bounds = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(row["lo"]), F.lit(row["hi"]) + step, step)).alias("b"))
        .collect()
    )
    edges = [r["b"] for r in bounds]
    return [(f"{i:06d}", edges[i], edges[i + 1]) for i in range(len(edges) - 1)]


def incremental_enrich(
    spark: SparkSession,
    sources: Sources,
    fact_path: str,
    state_path: str,
    batches: Sequence[tuple[str, object, object]],
    as_of_year: int = 2032,
    stop_after: int | None = None,
) -> int:
    """Merge the trade feed into the fact table batch by batch of arrival time.

    ``batches`` are (id, lo, hi) half-open ``received_at`` ranges.  Batches
    already recorded in ``state_path`` are skipped, so a stopped run resumes
    after its last committed batch.  ``stop_after`` ends the run after that
    many merged batches (for a controlled stop).  Returns the batches merged.
    """
    from mensa.operators.dimensions import dining_merchants
    from mensa.operators.weather import daily_weather

    done = committed_batches(spark, state_path)
    accounts = account_dimension(sources.accounts(spark), as_of_year).checkpoint()
    merchants = dining_merchants(sources.merchants(spark)).checkpoint()
    weather = daily_weather(sources.weather(spark)).checkpoint()
    merged = 0
    for batch_id, lo, hi in batches:
        if batch_id in done:
            continue
        if stop_after is not None and merged >= stop_after:
            break
        raw = sources.trades(spark).where((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
        merge_trade_batch(spark, raw, accounts, merchants, weather, fact_path, f"{state_path}/quarantine", batch_id)
        commit_batch(spark, state_path, batch_id)
        merged += 1
    return merged


BUCKETS = 64


def upsert_account_lines(spark: SparkSession, lines: DataFrame, table_path: str) -> int:
    """Merge a batch of account-file lines into the stored account table.

    The stored table keeps one raw line per account, the one with the highest
    ``line_no``, in ``BUCKETS`` hash buckets of accounts.  Each merge rewrites
    only the buckets that its lines fall into, as ``<table_path>/lines/version=<k>``,
    and then records for each of these that version ``k`` holds it now; a version
    left half written by a stopped run is never read, and the next run replaces it.
    The latest line wins whatever order batches come in, and a repeated batch or line
    changes nothing.  Returns the new version number.
    """
    cols = [f.name for f in CARD_ACCOUNTS.fields]
    given = lines.select(*cols).withColumn("bucket", _account_bucket())
    touched = sorted(r["bucket"] for r in given.select("bucket").distinct().collect())
    current = _current_buckets(spark, table_path)
    held = {b: version for b, version in current.items() if b in touched}
    combined = given.select(*cols)
    if held:
        combined = combined.unionByName(_stored_buckets(spark, table_path, held))
    merged = latest_by_key(combined, "account_id", "line_no").select(*cols).withColumn("bucket", _account_bucket())
    version = max(map(_version_of, committed_batches(spark, table_path)), default=-1) + 1
    merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{table_path}/lines/version={version}")
    commit_batch(spark, table_path, f"{version}:{','.join(map(str, touched))}")
    return version


def _account_bucket() -> F.Column:
    return F.pmod(F.xxhash64("account_id"), F.lit(BUCKETS)).cast("int")


def _version_of(record: str) -> int:
    return int(record.split(":")[0])


def _current_buckets(spark: SparkSession, table_path: str) -> dict[int, int]:
    """For each bucket, the newest complete version that holds it."""
    current = {}
    for record in sorted(committed_batches(spark, table_path), key=_version_of):
        buckets = record.split(":")[1]
        current.update(dict.fromkeys(map(int, buckets.split(",")) if buckets else (), _version_of(record)))
    return current


def _stored_buckets(spark: SparkSession, table_path: str, buckets: dict[int, int]) -> DataFrame:
    paths = [f"{table_path}/lines/version={version}/bucket={b}" for b, version in buckets.items()]
    return spark.read.schema(CARD_ACCOUNTS).parquet(*paths)


def stored_account_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest line of each account, from the current version of each bucket."""
    if not committed_batches(spark, table_path):
        raise ValueError(f"no account table at {table_path}")
    buckets = _current_buckets(spark, table_path)
    return _stored_buckets(spark, table_path, buckets) if buckets else spark.createDataFrame([], CARD_ACCOUNTS)


def stored_account_dimension(spark: SparkSession, table_path: str, as_of_year: int = 2032) -> DataFrame:
    """The current version of the stored account table, decoded like :func:`account_dimension`."""
    return account_dimension(stored_account_lines(spark, table_path), as_of_year)
