"""Where customers would go if a venue closed, to plan capacity at the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.operators.dimensions import DINING_VENUES

NOWHERE = 0


def venue_closure_impact(tx: DataFrame, venues: Sequence[int] = DINING_VENUES) -> DataFrame:
    """``closed, venue, slot, n, extra``: expected additional visits at each venue if another one closed.

    Each account's visits at the closed venue keep their slot and move to its other venues in proportion to
    its visits there; those of an account without another venue go to :data:`NOWHERE`.  ``n`` is the present
    number of visits at the receiving venue in the slot.

    The visits are first counted per account, venue and slot, so a busy account weighs no more than others.
    """
    counted = tx.groupBy("account_id", "venue", "slot").agg(F.count(F.lit(1)).alias("n"))
    at = [F.coalesce(F.sum(F.when(F.col("venue") == v, F.col("n"))), F.lit(0)).alias(str(v)) for v in venues]
    accounts = counted.groupBy("account_id").agg(
        F.collect_list(F.struct(F.col("venue").alias("closed"), "slot", "n")).alias("visits"),
        F.sum("n").alias("all"),
        F.array(*[F.struct(F.lit(v).alias("venue"), a.alias("n")) for v, a in zip(venues, at)]).alias("uses"),
    )
    cells = accounts.select("uses", "all", F.inline("visits")).checkpoint()

    present = cells.groupBy(F.col("closed").alias("venue"), "slot").agg(F.sum("n").alias("n"))
    here = F.element_at(F.filter("uses", lambda use: use["venue"] == F.col("closed")), 1)["n"]
    elsewhere = F.filter("uses", lambda use: (use["venue"] != F.col("closed")) & (use["n"] > 0))
    nowhere = F.array(F.struct(F.lit(NOWHERE).alias("venue"), F.lit(1).cast("long").alias("n")))
    moved = (
        cells.withColumn("others", F.col("all") - here)
        .select("closed", "slot", F.col("n").alias("visits"), "others",
                F.inline(F.when(F.col("others") > 0, elsewhere).otherwise(nowhere)))
        .groupBy("closed", "venue", "slot")
        .agg(F.sum(F.col("visits") * F.col("n") / F.greatest("others", F.lit(1))).alias("extra"))
    )
    return moved.join(present, ["venue", "slot"], "left").select(
        "closed", "venue", "slot", F.coalesce("n", F.lit(0)).alias("n"), "extra"
    )
