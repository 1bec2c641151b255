"""Tables written between the steps of a job, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mensa.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back: its rows outlive the executors that made them.

    Texts and token ids take most of the space, and Zstandard packs both tighter than the usual codec.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
