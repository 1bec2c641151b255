"""The dining facts as open data, without card numbers, exact times and recognisable holders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("gender", "student_type", "study_year", "age")


def open_data_release(tx: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """One row per transaction, with the holder's attributes shared by at least ``k`` holders.

    Where fewer accounts have the same four attributes, study year and age become null.  Where fewer than
    ``k`` of the accounts so changed share gender and type, these become null too, and if fewer than ``k``
    end without any attribute, their rows are left out, as are those of accounts without attributes.

    ``holder`` is a keyed hash of the account: without ``secret`` nobody can find it by trying all card numbers.
    Spark's logs show the plan with its constants; ``spark.sql.redaction.string.regex`` hides the secret there.

    What happens to an account depends on its attributes alone, so it is decided on the table of their
    combinations, which stays small however many accounts there are.
    """
    combinations = tx.select("account_id", *ATTRIBUTES).distinct().groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("accounts"))
    rare = F.col("accounts") < k
    alike = F.sum("accounts").over(Window.partitionBy("gender", "student_type", rare))
    hidden = combinations.withColumn("hidden", F.when(~rare, 0).when(alike >= k, 2).otherwise(4))
    sharing = F.sum("accounts").over(Window.partitionBy("hidden"))
    hidden = hidden.withColumn("sharing", sharing).where((F.col("hidden") < 4) | (F.col("sharing") >= k))

    key = F.lit(secret)
    holder = F.sha2(F.concat(key, F.sha2(F.concat(key, "account_id"), 256)), 256)
    shown = [F.when(F.col("hidden") < limit, F.col(c)).alias(c) for c, limit in zip(ATTRIBUTES, (4, 4, 2, 2))]
    return tx.join(hidden, list(ATTRIBUTES)).select(holder.alias("holder"), "date", "slot", "venue", "stall", "amount", *shown)


def write_release(release: DataFrame, path: str) -> None:
    """Write the release as Parquet by date; within a file, rows lie by holder, not in the order of payment."""
    rows = release.hint("rebalance", "date").sortWithinPartitions("date", "holder", "slot", "stall", "amount")
    rows.write.partitionBy("date").parquet(path)
