"""Tract forecasts: busiest tracts, time split without leakage, and the linear fit itself."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from urbanflow.plans import tracts


def test_features_use_only_earlier_hours(spark, root_small):
    f = tracts.busiest_tract_features(spark, root_small)
    assert f.select("tract_id").distinct().count() == tracts.TOP_TRACTS
    p = f.where(F.col("tract_id") == f.first()["tract_id"]).orderBy("hour").toPandas()
    want = p["label"].shift(1).rolling(24, min_periods=1).mean()
    assert np.allclose(p["ma_24"].iloc[1:], want.iloc[1:], equal_nan=True)
    assert p[p["slice"] == "train"]["hour"].max() < p[p["slice"] == "test"]["hour"].min()


def test_linear_fit_recovers_a_known_relation():
    rng = np.random.default_rng(3)
    n = 400
    # Made-up rows where the label is an exact linear function of two features.
    pdf = pd.DataFrame({c: rng.normal(size=n) for c in tracts.LINEAR_FEATURES})
    pdf["label"] = 2.0 + 3.0 * pdf["temp"] - 1.5 * pdf["rush"]
    pdf["tract_id"] = "t"
    pdf["slice"] = ["train"] * 340 + ["test"] * 60
    out = tracts._fit_linear(pdf).iloc[0]
    assert out["rmse"] < 1e-9 and out["n_train"] == 340 and out["n_test"] == 60


def test_linear_result_columns(spark, root_odd):
    got = tracts.tract_demand_forecast_linear(spark, root_odd)
    assert got.columns == ["tract_id", "n_train", "n_test", "mae", "rmse", "r2"]
