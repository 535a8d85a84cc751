"""Each job with reference SQL must return exactly what that SQL returns.

The SQL runs in DuckDB over the same Parquet tables; the Spark result is
written out and diffed there, doubles compared to six significant digits.
"""

from __future__ import annotations

import pytest
from urbanflow.plans import  rides


def test_profile_counts_distinct_values_without_widening_rows(spark, root_small):
    df = spark.createDataFrame([(0.0, "a", None), (-0.0, "b", None), (1.5, "b", None), (None, None, None)], "x double, s string, empty int")
    assert {tuple(r) for r in rides.distinct_values(df).collect()} == {("x", 2), ("s", 2)}
    # An Expand step would copy every row, as wide as the table, once for each column.
    assert "Expand" not in rides.ride_data_profile(spark, root_small)._jdf.queryExecution().toString()
