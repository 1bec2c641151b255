"""Keep the fact table current from the trade feed as a stream.

The feed lands as Parquet files in arrival order.  Each micro-batch is merged
into the fact table by :func:`mensa.plans.incremental.merge_trade_batch`,
which anti-joins on the trade key: the fact table itself is the
deduplication state, so a resend is dropped however late it comes, and a
micro-batch replayed after a restart adds nothing twice.  Stream progress is
kept in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mensa.operators.dimensions import account_dimension, dining_merchants
from mensa.operators.weather import daily_weather
from mensa.plans.incremental import merge_trade_batch
from mensa.sources.readers import Sources
from mensa.sources.schemas import CARD_TRADES
from mensa.streaming.runs import start_batches


def trade_feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1000) -> DataFrame:
    """The raw trade feed as a stream over Parquet files landing under ``landing``.

    Files are taken oldest first, at most ``files_per_batch`` per micro-batch.
    """
    return (
        spark.readStream.schema(CARD_TRADES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def start_enrich_stream(
    spark: SparkSession,
    feed: DataFrame,
    sources: Sources,
    fact_path: str,
    quarantine_path: str,
    checkpoint: str,
    as_of_year: int = 2032,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that merges each micro-batch of ``feed`` into the fact table.

    The dimensions and the daily weather are static: they are computed once
    and checkpointed, so every micro-batch joins against the same snapshot.
    With ``available_now`` the stream processes what has landed and stops;
    otherwise it keeps running.
    """
    accounts = account_dimension(sources.accounts(spark), as_of_year).checkpoint()
    merchants = dining_merchants(sources.merchants(spark)).checkpoint()
    weather = daily_weather(sources.weather(spark)).checkpoint()

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_trade_batch(
            batch.sparkSession, batch, accounts, merchants, weather, fact_path, quarantine_path, batch_id
        )

    return start_batches(feed, merge, checkpoint, available_now)
