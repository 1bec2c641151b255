"""Stalls that a customer hasn't tried and that customers with similar tastes use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stall_recommendations(tx: DataFrame, k: int = 3, scale: int = 1_000_000) -> DataFrame:
    """``account_id, rank, venue, stall, score``: up to ``k`` untried stalls for each account.

    Two stalls are alike by the share of accounts that tried both among those that tried either, in whole
    parts of ``scale``.  A stall's score is its likeness to all stalls that the account has tried; stalls
    without any are left out, and of equal scores the lower venue, then the lower name, comes first.

    Accounts with the same set of tried stalls get the same advice, so likeness and scores are worked out
    once for each different set.  A set is no longer than the list of stalls, whatever the number of visits.
    """
    stall = F.struct("venue", "stall").alias("stall")
    tastes = tx.select("account_id", stall).groupBy("account_id").agg(F.sort_array(F.collect_set("stall")).alias("tried"))
    tastes = tastes.checkpoint()
    sets = tastes.groupBy("tried").agg(F.count(F.lit(1)).alias("accounts")).checkpoint()

    users = sets.select(F.explode("tried").alias("one"), "accounts").groupBy("one").agg(F.sum("accounts").alias("users"))
    together = (
        sets.select("accounts", "tried", F.explode("tried").alias("one"))
        .select("accounts", "one", F.explode("tried").alias("other"))
        .where("one != other")
        .groupBy("one", "other")
        .agg(F.sum("accounts").alias("both"))
    )
    likeness = (
        together.join(users, "one")
        .join(users.select(F.col("one").alias("other"), F.col("users").alias("other_users")), "other")
        .select("one", "other", F.expr(f"{scale} * both div (users + other_users - both)").alias("likeness"))
        .where("likeness > 0")
    )
    scores = (
        sets.select("tried", F.explode("tried").alias("one"))
        .join(likeness, "one")
        .where(~F.array_contains("tried", F.col("other")))
        .groupBy("tried", "other")
        .agg(F.sum("likeness").alias("score"))
    )
    best_first = Window.partitionBy("tried").orderBy(F.desc("score"), "other")
    advice = scores.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return tastes.join(advice, "tried").select("account_id", "rank", "other.venue", "other.stall", "score")
