"""Every query with reference SQL returns exactly what the SQL returns.

The SQL (DuckDB, over the raw tables) is an independent statement of each
query; it runs the merge by plain joins and windows, without the
skew-handling or pre-aggregation the Spark plans use.
"""

from __future__ import annotations

import pytest

from mensa.plans import queries
from mensa.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, scale):
    folder = tables(scale)
    df = getattr(queries, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(folder, SQL[name])
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    order = [cols.index(c) for c in df.columns]
    want = [tuple(r[i] for i in order) for r in want]
    assert_same_rows(df.columns, got, want)
