"""Current-version selection keeps the latest row's values, nulls included."""

from __future__ import annotations

import datetime as dt

from urbanflow.operators.versions import current_versions


def test_latest_row_wins_even_with_nulls(spark):
    t0, t1 = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 2, 8)
    # Made-up trip versions: the correction blanks the fare and changes the area.
    rows = [("a", t0, 5.0, 1), ("a", t1, None, 2), ("b", t0, 7.0, None), ("b", t0, 7.0, None)]
    df = spark.createDataFrame(rows, "trip_id string, received_at timestamp_ntz, fare double, area int")
    got = {r["trip_id"]: r for r in current_versions(df).collect()}
    assert got["a"]["received_at"] == t1 and got["a"]["fare"] is None and got["a"]["area"] == 2
    assert got["b"]["fare"] == 7.0 and got["b"]["area"] is None
    assert current_versions(df).columns == df.columns


def test_unused_columns_are_not_read(spark, root_small):
    from urbanflow.plans.rides import current_rides

    plan = current_rides(spark, root_small).select("trip_id", "fare")._jdf.queryExecution().executedPlan().toString()
    assert "pickup_centroid_location" not in plan
