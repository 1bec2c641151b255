"""Dimension tables: decoded accounts and dining terminals.

Both files repeat keys: a later line corrects an earlier one.  The latest line
per key is chosen with ``max_by`` inside a grouped aggregation, which Spark
evaluates partially before the shuffle, so a heavily repeated key never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.functions.codes import GENDER_CODES, STUDENT_TYPE_CODES, decode

DINING_VENUES = (1, 2, 3, 4, 5, 6, 7)
UNDECODABLE = "undecodable"


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def _decoded_accounts(accounts: DataFrame, as_of_year: int) -> DataFrame:
    latest = latest_by_key(accounts, "account_id", "line_no")
    return latest.select(
        "account_id",
        decode(F.col("gender"), GENDER_CODES).alias("gender"),
        (F.lit(as_of_year) - F.col("birth_year")).alias("age"),
        (F.lit(as_of_year) - F.col("entry_year")).alias("study_year"),
        decode(F.col("student_type"), STUDENT_TYPE_CODES).alias("student_type"),
    )


def _decodable(df: DataFrame) -> F.Column:
    return (
        F.col("gender").isNotNull()
        & F.col("student_type").isNotNull()
        & F.col("age").isNotNull()
        & F.col("study_year").isNotNull()
    )


def account_dimension(accounts: DataFrame, as_of_year: int = 2032) -> DataFrame:
    """Decoded account table, one row per account whose latest line decodes.

    gender 'M'/'F', student_type 'U'/'M'/'P', age and study_year relative to
    ``as_of_year``.  A latest line with an unknown code or a missing year is
    left out; an earlier good line does not stand in for it.
    """
    d = _decoded_accounts(accounts, as_of_year)
    return d.where(_decodable(d)).select("account_id", "gender", "age", "study_year", "student_type")


def account_rejects(accounts: DataFrame, as_of_year: int = 2032) -> DataFrame:
    """Accounts left out of :func:`account_dimension` because their latest line does not decode."""
    d = _decoded_accounts(accounts, as_of_year)
    return d.where(~_decodable(d)).select("account_id", F.lit(UNDECODABLE).alias("reason"))


def dining_merchants(merchants: DataFrame, venues: Sequence[int] = DINING_VENUES) -> DataFrame:
    """Dining terminals: merchant_id, stall (as written) and venue.

    Non-dining lines are filtered before the latest line is chosen, so a closed
    or non-dining line never hides a dining one.  A stall is (venue, stall).
    """
    dining = merchants.where(F.col("venue_code").isin(*venues)).select(
        "merchant_id", "stall", F.col("venue_code").alias("venue"), "line_no"
    )
    return latest_by_key(dining, "merchant_id", "line_no").select("merchant_id", "stall", "venue")
