"""Customer segments: accounts grouped by where and at what hour of the day they eat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.operators.dimensions import DINING_VENUES


def visit_profiles(tx: DataFrame, venues: Sequence[int] = DINING_VENUES) -> DataFrame:
    """Per account its number of visits, and their shares by venue and then by hour as one array."""
    cells = [F.count_if(F.col("venue") == v) for v in venues] + [F.count_if(F.hour("ts") == h) for h in range(24)]
    counted = tx.groupBy("account_id").agg(F.count(F.lit(1)).alias("visits"), F.array(*cells).alias("cells"))
    return counted.select("account_id", "visits", F.transform("cells", lambda n: n / F.col("visits")).alias("profile"))


def customer_segments(tx: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """``account_id, segment, visits``: accounts split into ``k`` segments by k-means on their profiles.

    The means are fitted to the different profiles, each weighted by its
    accounts.  They start at ``k`` different ones, so equal profiles cannot
    take up two starting places.
    """
    profiles = visit_profiles(tx).checkpoint().withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        return profiles.select("account_id", F.lit(None).cast("int").alias("segment"), "visits")
    different = profiles.groupBy("profile").agg(F.count(F.lit(1)).cast("double").alias("accounts"))
    # The row solver also takes fewer different profiles than k.
    means = KMeans(k=k, initMode="random", maxIter=300, tol=1e-9, seed=seed, weightCol="accounts", solver="row")
    model = means.fit(different.withColumn("features", array_to_vector("profile")))
    return model.transform(profiles).select("account_id", (F.col("prediction") + 1).alias("segment"), "visits")
