"""Corrected account lines reach the stored facts, and only the dates concerned are rewritten."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mensa.operators.enrich import fact_table_from_raw
from mensa.plans import corrections
from mensa.plans.corrections import correct_accounts, store_facts, stored_facts
from mensa.sources.readers import Sources
from tests.conftest import tables


def rows(df):
    return Counter(map(tuple, df.collect()))


def files(path):
    return {d: set(os.listdir(f"{path}/transactions/{d}")) for d in os.listdir(f"{path}/transactions") if d.startswith("date=")}


@pytest.fixture(scope="module")
def feeds(spark):
    sources = Sources.in_folder(tables("sf0.001"))
    return sources, sources.accounts(spark).checkpoint()


def facts_of(spark, sources, lines):
    return fact_table_from_raw(sources.trades(spark), lines, sources.merchants(spark), sources.weather(spark))


def test_corrections_equal_a_full_rebuild(spark, scratch, feeds):
    sources, lines = feeds
    first = lines.groupBy("account_id").agg(F.min("line_no").alias("line_no"))
    before = lines.join(first, ["account_id", "line_no"], "left_semi").select(lines.columns)
    # Three made-up corrections: an account of another type, one that no longer decodes, and one that never paid.
    some = [r.account_id for r in facts_of(spark, sources, before).select("account_id").distinct().orderBy("account_id").limit(2).collect()]
    made = spark.createDataFrame(
        [(some[0], "S1", "女", 2010, 2030, "博士", 10**7), (some[1], "S2", None, 2010, 2030, "博士", 10**7), ("x", "S3", "女", 2010, 2030, "博士", 10**7)],
        "account_id string, student_code string, gender string, birth_year int, entry_year int, student_type string, line_no long",
    )
    later = lines.join(first, ["account_id", "line_no"], "left_anti").select(lines.columns).unionByName(made)
    store_facts(spark, sources, before, scratch)
    old = rows(stored_facts(spark, scratch))
    assert old == rows(facts_of(spark, sources, before))
    report = {r.account_id: r for r in correct_accounts(spark, later, scratch).collect()}
    new = rows(stored_facts(spark, scratch))
    assert new == rows(facts_of(spark, sources, before.unionByName(later)))
    changed = {r[0] if isinstance(r[0], str) else r[1] for r in (old - new) + (new - old)}
    assert set(report) == changed and set(some) <= changed
    assert (report[some[0]].new_cohort, report[some[1]].new_n, report[some[1]].new_cohort) == ("P", 0, None)
    assert report[some[0]].old_n == report[some[0]].new_n > 0
    was = files(scratch)
    assert correct_accounts(spark, later, scratch).count() == 0 and files(scratch) == was


def test_only_dates_concerned_are_rewritten_and_a_stopped_run_is_finished(spark, scratch, feeds, monkeypatch):
    sources, lines = feeds
    store_facts(spark, sources, lines, scratch)
    facts = stored_facts(spark, scratch)
    one = facts.groupBy("account_id").agg(F.collect_set("date").alias("dates")).orderBy(F.size("dates"), "account_id").first()
    line = lines.where(F.col("account_id") == one.account_id).limit(1)
    line = line.withColumn("line_no", F.lit(10**7).cast("long")).withColumn("birth_year", F.lit(1990)).select(lines.columns)
    was = files(scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        done = []
        put = corrections._replace_staged
        patch.setattr(corrections, "_replace_staged", lambda *a: stop() if done else done.append(put(*a)))
        with pytest.raises(RuntimeError):
            correct_accounts(spark, line, scratch)
    assert files(scratch) == was
    assert [r.account_id for r in correct_accounts(spark, line, scratch).collect()] == [one.account_id]
    now = files(scratch)
    assert {d for d in now if now[d] != was[d]} == {f"date={d}" for d in one.dates}
    assert rows(stored_facts(spark, scratch)) == rows(facts_of(spark, sources, lines.unionByName(line)))


def test_rows_that_lie_by_date_are_written_as_they_are(spark, scratch):
    from mensa.operators.enrich import fact_table_from_raw
    from mensa.sources.writers import read_fact_table, write_fact_table
    from tests.fixtures import frames

    write_fact_table(fact_table_from_raw(*frames(spark)), f"{scratch}/a")
    stored = read_fact_table(spark, f"{scratch}/a")
    write_fact_table(stored, f"{scratch}/b", by_date=True)
    assert sorted(map(tuple, read_fact_table(spark, f"{scratch}/b").collect())) == sorted(map(tuple, stored.collect())) != []
