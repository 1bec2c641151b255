"""Customer segments: settled, none empty, equal profiles together."""

from __future__ import annotations

import numpy as np

from mensa.operators.segments import customer_segments, visit_profiles
from mensa.plans.queries import fact_table
from tests.conftest import tables


def test_segments_are_settled(spark):
    tx = fact_table(spark, tables("sf0.001")).checkpoint()
    rows = customer_segments(tx).join(visit_profiles(tx).drop("visits"), "account_id").toPandas()
    profiles, segment = np.array(rows["profile"].tolist()), rows["segment"].to_numpy()
    assert len(rows) == tx.select("account_id").distinct().count()
    assert rows["visits"].sum() == tx.count()
    assert np.allclose(profiles.sum(1), 2)  # shares by venue and shares by hour
    assert sorted(set(segment)) == [1, 2, 3, 4, 5]

    means = np.array([profiles[segment == s].mean(0) for s in range(1, 6)])
    distance = ((profiles[:, None] - means[None]) ** 2).sum(2)
    own = distance[np.arange(len(rows)), segment - 1]
    assert (own <= distance.min(1) + 1e-9).mean() >= 0.98
    assert rows.assign(profile=rows["profile"].map(tuple)).groupby("profile")["segment"].nunique().max() == 1


def test_fewer_profiles_than_segments(spark):
    rows = [("a", 1, "2031-10-01 12:00:00"), ("b", 1, "2031-10-02 12:30:00"), ("c", 2, "2031-10-01 18:00:00")]
    tx = spark.createDataFrame(rows, "account_id string, venue int, ts string").selectExpr(
        "account_id", "venue", "cast(ts AS timestamp_ntz) AS ts"
    )
    found = {r.account_id: r.segment for r in customer_segments(tx).collect()}
    assert found["a"] == found["b"] != found["c"]
    assert customer_segments(tx.limit(0)).count() == 0
