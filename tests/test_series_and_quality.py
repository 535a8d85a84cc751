"""Series statistics against direct NumPy computations; sample reports by their definitions."""

from __future__ import annotations

import os

import numpy as np

from urbanflow.plans import quality, series


def test_autocorrelation_matches_numpy(spark, root_small):
    got = series.demand_autocorrelation(spark, root_small).toPandas().sort_values("lag")
    x = series.hourly_series(series.current_rides(spark, root_small)).toPandas().sort_values("t")["x"].to_numpy()
    d = x - x.mean()
    acf = np.array([(d[: len(d) - k] * d[k:]).sum() / (d * d).sum() for k in range(49)])
    assert np.allclose(got["acf"].to_numpy(), acf, atol=1e-10)
    pacf = [1.0]
    for k in range(1, 49):
        r = np.array([[acf[abs(i - j)] for j in range(k)] for i in range(k)])
        pacf.append(np.linalg.solve(r, acf[1: k + 1])[-1])
    assert np.allclose(got["pacf"].to_numpy(), pacf, atol=1e-8)


def test_series_is_zero_filled(spark, root_odd):
    s = series.hourly_series(series.current_rides(spark, root_odd)).toPandas()
    assert (np.diff(np.sort(s["t"].to_numpy())) == 1).all()
    assert s["x"].sum() == series.current_rides(spark, root_odd).count()


def test_decomposition_adds_up(spark, root_small):
    p = series.demand_decomposition(spark, root_small).toPandas().dropna()
    assert np.allclose(p["trend"] + p["seasonal"] + p["remainder"], p["rides"])
    season = p.groupby(p["hour"].dt.hour)["seasonal"].first()
    assert abs(season.mean()) < 1e-9


def test_kolmogorov_tail_known_values(spark):
    from pyspark.sql import functions as F
    got = spark.range(1).select(quality.kolmogorov_sf(F.lit(1.0)).alias("a"),
                                quality.kolmogorov_sf(F.lit(1.36)).alias("b")).first()
    assert abs(got["a"] - 0.26999967) < 1e-6
    assert abs(got["b"] - 0.0494) < 1e-3


def test_outlier_comparison_full_rates(spark, root_odd):
    rep = quality.outlier_method_comparison(spark, root_odd).toPandas()
    full = rep[rep["dataset"] == "full"]
    assert (full["rate_gap_pct"] == 0).all()
    assert set(rep["method"]) == {"zscore", "iqr"}


def test_fidelity_report_has_every_measure(spark, root_odd):
    rep = quality.sample_fidelity_report(spark, root_odd).toPandas()
    assert set(rep["measure"]) == {"fare", "trip_miles", "trip_seconds", "weekday", "month"}
    assert rep["p_value"].between(0, 1).all()


def test_object_inventory_lists_files(spark, root_odd):
    got = {r["key"]: r["size_bytes"] for r in quality.object_inventory(spark, root_odd).collect()}
    want = {f: os.path.getsize(os.path.join(root_odd, f)) for f in os.listdir(root_odd)}
    assert got == want


def test_trend_forecast_covers_the_last_week(spark, root_small):
    f = series.demand_trend_forecast(spark, root_small).toPandas()
    assert sorted(f["horizon"]) == list(range(1, 169))
    assert ((f["lower"] <= f["forecast"]) & (f["forecast"] <= f["upper"])).all()
    last = series.hourly_series(series.current_rides(spark, root_small)).agg({"hour": "max"}).first()[0]
    assert f["hour"].max().to_pydatetime() == last
