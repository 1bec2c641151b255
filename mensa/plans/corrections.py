"""A stored fact table that follows later corrections of the account file.

The stored table holds every dining transaction; where the account doesn't decode, its attributes are
null and :func:`stored_facts` leaves the row out.  A correction therefore never needs the trade feed
again: facts that appear or vanish only change their attributes.  Of the table, partitioned by date,
only the dates on which a changed account paid are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.functions.codes import cohort
from mensa.operators.dimensions import account_dimension, latest_by_key
from mensa.operators.enrich import fact_table_from_raw
from mensa.plans.incremental import commit_batch, committed_batches, stored_account_lines, upsert_account_lines
from mensa.sources.readers import Sources
from mensa.sources.schemas import CARD_ACCOUNTS, FACT_COLUMNS
from mensa.sources.writers import read_fact_table, write_fact_table

ATTRIBUTES = ("gender", "age", "study_year", "student_type")


def store_facts(spark: SparkSession, sources: Sources, lines: DataFrame, path: str, as_of_year: int = 2032) -> None:
    """Write a new store under ``path``: the facts of ``sources`` with the accounts of ``lines``."""
    upsert_account_lines(spark, lines, f"{path}/accounts")
    trades, merchants, samples = sources.trades(spark), sources.merchants(spark), sources.weather(spark)
    facts = fact_table_from_raw(trades, lines, merchants, samples, as_of_year, keep_unknown_accounts=True)
    write_fact_table(facts, f"{path}/transactions")


def stored_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table as it stands: the transactions whose account decodes."""
    return read_fact_table(spark, f"{path}/transactions").where("gender IS NOT NULL")


def correct_accounts(spark: SparkSession, lines: DataFrame, path: str, as_of_year: int = 2032) -> DataFrame:
    """Take in further account lines and bring the stored facts up to date.

    Returns ``account_id, old_n, new_n, old_cohort, new_cohort`` for every account of which a fact appeared,
    vanished or changed.  The same lines again change nothing and give no row.

    The rows of the dates concerned are first written beside the table and then take the place of the old
    ones.  A run that stopped in between is finished by the next, which starts with what was written.
    """
    _replace_staged(spark, path)
    changed = _changed_accounts(stored_account_lines(spark, f"{path}/accounts"), lines, as_of_year).checkpoint()
    facts = read_fact_table(spark, f"{path}/transactions")
    touched = (
        facts.select("account_id", "date")
        .join(changed.select("account_id"), "account_id", "left_semi")
        .groupBy("account_id", "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    dates = [r["date"] for r in touched.select("date").distinct().collect()]  # bounded by the calendar
    if dates:
        new = changed.select("account_id", F.lit(True).alias("_changed"), F.col("new").alias("_new"))
        replaced = {c: F.when(F.col("_changed"), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in ATTRIBUTES}
        rows = facts.where(F.col("date").isin(dates)).join(new, "account_id", "left").withColumns(replaced)
        version = str(len(committed_batches(spark, f"{path}/staged")))
        write_fact_table(rows.select(*FACT_COLUMNS), f"{path}/staged/version={version}")
        commit_batch(spark, f"{path}/staged", version)
        _replace_staged(spark, path)
    upsert_account_lines(spark, lines, f"{path}/accounts")

    def figures(side: str) -> tuple[F.Column, F.Column]:
        known = F.col(side).isNotNull()
        group = cohort(F.col(f"{side}.student_type"), F.col(f"{side}.study_year"))
        return F.when(known, F.col("n")).otherwise(0).alias(f"{side}_n"), F.when(known, group).alias(f"{side}_cohort")

    (old_n, old_cohort), (new_n, new_cohort) = figures("old"), figures("new")
    per_account = touched.groupBy("account_id").agg(F.sum("n").alias("n"))
    return changed.join(per_account, "account_id").select("account_id", old_n, new_n, old_cohort, new_cohort)


def _changed_accounts(stored: DataFrame, lines: DataFrame, as_of_year: int) -> DataFrame:
    """``account_id, old, new``: attributes before and after ``lines``, null where the account doesn't decode."""
    columns = [f.name for f in CARD_ACCOUNTS.fields]
    given = lines.select(*columns)
    # Only accounts with a line in this batch can change.
    concerned = stored.select(*columns).join(given.select("account_id").distinct(), "account_id", "left_semi").select(*columns)

    def attributes(of: DataFrame, name: str) -> DataFrame:
        return account_dimension(of, as_of_year).select("account_id", F.struct(*ATTRIBUTES).alias(name))

    latest = latest_by_key(concerned.unionByName(given), "account_id", "line_no")
    both = attributes(concerned, "old").join(attributes(latest, "new"), "account_id", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new")))


def _replace_staged(spark: SparkSession, path: str) -> None:
    """Put the newest staged dates in the table's place, unless that was done."""
    staged = max(map(int, committed_batches(spark, f"{path}/staged")), default=None)
    if staged is None or str(staged) in committed_batches(spark, f"{path}/replaced"):
        return
    rows = read_fact_table(spark, f"{path}/staged/version={staged}")
    write_fact_table(rows, f"{path}/transactions", replace="dates", by_date=True)
    commit_batch(spark, f"{path}/replaced", str(staged))
