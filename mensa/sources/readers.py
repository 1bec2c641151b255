"""Readers for the raw feeds.

Every feed is scanned with its explicit schema, so only the columns a query
selects are read (Parquet column pruning) and filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mensa.sources import schemas


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Scan one table with an explicit schema."""
    return spark.read.schema(schema).format(fmt).load(path)


@dataclass(frozen=True)
class Sources:
    """Locations of the five input feeds.

    ``Sources.in_folder(folder)`` names the conventional layout, one Parquet
    table per feed (``<folder>/card_trades.parquet`` and so on).
    """

    card_trades: str
    card_accounts: str
    card_merchants: str
    weather_samples: str
    venue_sites: str

    @classmethod
    def in_folder(cls, folder: str) -> "Sources":
        folder = folder.rstrip("/")
        return cls(
            card_trades=f"{folder}/card_trades.parquet",
            card_accounts=f"{folder}/card_accounts.parquet",
            card_merchants=f"{folder}/card_merchants.parquet",
            weather_samples=f"{folder}/weather_samples.parquet",
            venue_sites=f"{folder}/venue_sites.parquet",
        )

    def trades(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.card_trades, schemas.CARD_TRADES)

    def accounts(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.card_accounts, schemas.CARD_ACCOUNTS)

    def merchants(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.card_merchants, schemas.CARD_MERCHANTS)

    def weather(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.weather_samples, schemas.WEATHER_SAMPLES)

    def sites(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.venue_sites, schemas.VENUE_SITES)
