"""Hourly bike outflow forecasts for the busiest census tracts.

Both models read the tract-hour demand table, take the five tracts with the
greatest total outflow, and split each tract's hours by time (last 15% test).
Features use only earlier hours: the trailing 24-hour mean stops at the hour
before the target, and lags are whole hours back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.operators.learning import assemble, importance_table, regression_metrics, time_split
from urbanflow.plans.bikes import tract_hour_demand_of
from urbanflow.plans.demand import calendar
from urbanflow.plans.weather import city_weather
from urbanflow.session import cut_lineage, run_dir
from urbanflow.sources.tables import persist_result

TOP_TRACTS = 5
WEATHER = ["temp", "dwpt", "rhum", "prcp", "wspd", "pres", "wdir", "snow"]
LINEAR_FEATURES = ["hour_of_day", "weekday", "month", "is_weekend", "rush", "day_of_year", "ma_24", *WEATHER]
BOOSTED_FEATURES = [*LINEAR_FEATURES, "lag_1", "lag_12", "lag_24"]


def busiest_tract_features(spark: SparkSession, root: str, n: int = TOP_TRACTS) -> DataFrame:
    """Tract-hour rows of the ``n`` busiest tracts with calendar, lag and weather features
    and ``slice`` ('train' or 'test') by each tract's own time order."""
    demand = tract_hour_demand_of(spark, root).select("tract_id", "hour", "outflow")
    totals = demand.groupBy("tract_id").agg(F.sum("outflow").alias("total"))
    top = totals.orderBy(F.desc("total"), "tract_id").limit(n).select("tract_id")
    d = demand.join(F.broadcast(top), "tract_id")
    w = Window.partitionBy("tract_id").orderBy("hour")
    d = d.withColumns({
        "ma_24": F.avg("outflow").over(w.rowsBetween(-24, -1)),
        **{f"lag_{k}": F.lag("outflow", k).over(w).cast("double") for k in (1, 12, 24)},
        **calendar(), "day_of_year": F.dayofyear("hour"),
        "label": F.col("outflow").cast("double")})
    wx = city_weather(spark, root).select("hour", *WEATHER)
    d = d.join(F.broadcast(wx), "hour", "left")
    lo_hi = d.groupBy("tract_id").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    n_h = F.timestamp_diff("HOUR", F.col("lo"), F.col("hi")) + 1
    t = F.timestamp_diff("HOUR", F.col("lo"), F.col("hour"))
    return (d.join(F.broadcast(lo_hi), "tract_id")
            .withColumn("slice", F.when(t >= F.floor(n_h * 0.85), "test").otherwise("train"))
            .drop("lo", "hi"))


def _fit_linear(pdf: pd.DataFrame) -> pd.DataFrame:
    train = pdf[pdf["slice"] == "train"]
    test = pdf[pdf["slice"] == "test"]
    x_tr = train[LINEAR_FEATURES].astype(float)
    means = x_tr.mean().fillna(0.0)
    x_tr = x_tr.fillna(means)
    sd = x_tr.std(ddof=0).replace(0, np.nan)
    z = lambda x: ((x.fillna(means) - means) / sd).fillna(0.0).to_numpy()
    a_tr = np.column_stack([np.ones(len(train)), z(x_tr)])
    coef, *_ = np.linalg.lstsq(a_tr, train["label"].to_numpy(), rcond=None)
    pred = np.column_stack([np.ones(len(test)), z(test[LINEAR_FEATURES].astype(float))]) @ coef
    y = test["label"].to_numpy()
    e = pred - y
    sst = ((y - y.mean()) ** 2).sum() if len(y) else 0.0
    base = train["label"].mean()
    return pd.DataFrame({
        "tract_id": [pdf["tract_id"].iloc[0]], "n_train": [len(train)], "n_test": [len(test)],
        "mae": [float(np.abs(e).mean()) if len(e) else None],
        "rmse": [float(np.sqrt((e ** 2).mean())) if len(e) else None],
        "r2": [float(1 - (e ** 2).sum() / sst) if sst > 0 else None],
        "mean_rmse": [float(np.sqrt(((y - base) ** 2).mean())) if len(y) else None],
        "coefficients": [[float(c) for c in coef]]})


LINEAR_SCHEMA = ("tract_id string, n_train long, n_test long, mae double, rmse double, r2 double, "
                 "mean_rmse double, coefficients array<double>")


def tract_demand_forecast_linear(spark: SparkSession, root: str) -> DataFrame:
    """Standardized least squares per busiest tract; test metrics per tract.

    The coefficient table (intercept first, then features in order) and the
    training-mean baseline RMSE are written beside the result.
    """
    feats = busiest_tract_features(spark, root).select("tract_id", "hour", "slice", "label", *LINEAR_FEATURES)
    fitted = persist_result(feats.groupBy("tract_id").applyInPandas(_fit_linear, LINEAR_SCHEMA), "tract_linear_fit")
    names = F.array(*[F.lit(n) for n in ["intercept", *LINEAR_FEATURES]])
    persist_result(fitted.select("tract_id", F.posexplode("coefficients").alias("i", "coefficient"))
                   .withColumn("feature", F.element_at(names, F.col("i") + 1)).drop("i"), "tract_linear_coefficients")
    return fitted.select("tract_id", "n_train", "n_test", "mae", "rmse", "r2")


def tract_demand_forecast_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees per busiest tract (100 trees, rate 0.1, depth 6), the last 15% of
    the training hours held out for early stopping; test metrics per tract.

    One MLlib fit per tract (the tract count is fixed); each model and its
    importance ranking are saved under the shared work root.
    """
    feats = busiest_tract_features(spark, root).where(F.col("lag_24").isNotNull())
    feats = cut_lineage(feats)
    folder = run_dir(spark, "tract_boosted")
    tracts = [r["tract_id"] for r in feats.select("tract_id").distinct().orderBy("tract_id").collect()]
    results = []
    for tract in tracts:
        t = feats.where(F.col("tract_id") == tract).drop("slice")
        t = time_split(t, test_share=0.15, validation_share=0.15)
        means = t.where(F.col("slice") == "train").agg(*[F.avg(c).alias(c) for c in WEATHER + ["ma_24"]]).first()
        t = t.fillna({c: float(means[c] or 0.0) for c in WEATHER + ["ma_24"]})
        data, names, _ = assemble(t, BOOSTED_FEATURES)
        fit_rows = data.where(F.col("slice") != "test").withColumn("is_val", F.col("slice") == "validation")
        model = GBTRegressor(featuresCol="features", labelCol="label", validationIndicatorCol="is_val",
                             maxIter=100, stepSize=0.1, maxDepth=6, seed=42).fit(fit_rows)
        model.write().overwrite().save(f"{folder}/{tract}/model")
        importance_table(spark, names, model.featureImportances).write.mode("overwrite").parquet(
            f"{folder}/{tract}/importance")
        m = regression_metrics(model.transform(data.where(F.col("slice") == "test"))).first()
        n_train = data.where(F.col("slice") != "test").count()
        results.append((tract, n_train, m["rows"], m["mae"], m["rmse"], m["r2"], m["mape"]))
    return spark.createDataFrame(
        results, "tract_id string, n_train bigint, n_test bigint, mae double, rmse double, r2 double, mape double")
