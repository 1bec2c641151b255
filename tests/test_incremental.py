"""The stored account table ignores versions that a stopped run left half written."""

from __future__ import annotations

import os

from mensa.plans.incremental import stored_account_dimension, upsert_account_lines
from tests.fixtures import frames


def test_a_partial_version_is_not_read(spark, scratch):
    accounts = frames(spark)[1]
    table = f"{scratch}/accounts"
    assert upsert_account_lines(spark, accounts, table) == 0
    want = sorted(map(tuple, stored_account_dimension(spark, table).collect()))
    accounts.limit(1).write.parquet(f"{table}/lines/version=1")  # written, never recorded as complete
    assert sorted(map(tuple, stored_account_dimension(spark, table).collect())) == want
    assert upsert_account_lines(spark, accounts.limit(1), table) == 1
    assert sorted(map(tuple, stored_account_dimension(spark, table).collect())) == want


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    lines = spark.range(2000).selectExpr(
        "cast(id AS string) account_id", "'S1' student_code", "'女' gender", "2010 birth_year", "2030 entry_year", "'本科' student_type", "id line_no"
    )
    table = f"{scratch}/accounts"
    upsert_account_lines(spark, lines, table)
    assert upsert_account_lines(spark, lines.where("false"), table) == 1
    one = lines.where("account_id = '7'").selectExpr("account_id", "student_code", "'男' gender", "birth_year", "entry_year", "student_type", "5000L line_no")
    upsert_account_lines(spark, one, table)
    assert sum(d.startswith("bucket=") for d in os.listdir(f"{table}/lines/version=2")) == 1
    got = {r.account_id: r.gender for r in stored_account_dimension(spark, table).collect()}
    assert got == {str(i): "M" if i == 7 else "F" for i in range(2000)}
