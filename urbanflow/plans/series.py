"""City-wide hourly ride series: autocorrelation and classical decomposition.

The series has one row per hour of the span, so its length grows with the
time covered, not with the number of rides.  Lagged products and moving
averages are computed as equi-joins on the hour index with the lags
exploded, which keeps the work distributed instead of running one window over
the whole series in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.time import floor_hour, weekday0
from urbanflow.plans.rides import current_rides
from urbanflow.session import cut_lineage
from urbanflow.sources.tables import persist_result


def hourly_series(cur: DataFrame, ts: str = "trip_start_timestamp") -> DataFrame:
    """(t, hour, x): rides per hour, zero-filled from the first to the last hour; t = 0, 1, ..."""
    counts = cur.groupBy(floor_hour(ts).alias("hour")).agg(F.count(F.lit(1)).alias("x"))
    b = counts.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    spine = counts.sparkSession.range(1).select(
        F.posexplode(F.sequence(F.lit(b["lo"]), F.lit(b["hi"]), F.expr("INTERVAL 1 HOUR"))).alias("t", "hour"))
    return (spine.join(counts, "hour", "left")
            .select(F.col("t").cast("bigint").alias("t"), "hour", F.coalesce("x", F.lit(0)).cast("double").alias("x")))


def _lag_products(d: DataFrame, max_lag: int) -> DataFrame:
    left = d.select("t", "d", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    right = d.select(F.col("t").alias("t2"), F.col("d").alias("d2"))
    return left.join(right, F.col("t") + F.col("lag") == F.col("t2"))


def pacf_from_acf(acf: list[float]) -> list[float]:
    """Partial autocorrelations by the Durbin-Levinson recursion (Yule-Walker)."""
    out = [1.0]
    phi_prev: list[float] = []
    for k in range(1, len(acf)):
        if k == 1:
            phi_kk = acf[1]
            phi = [phi_kk]
        else:
            num = acf[k] - sum(phi_prev[j] * acf[k - 1 - j] for j in range(k - 1))
            den = 1.0 - sum(phi_prev[j] * acf[j + 1] for j in range(k - 1))
            phi_kk = num / den if den != 0 else float("nan")
            phi = [phi_prev[j] - phi_kk * phi_prev[k - 2 - j] for j in range(k - 1)] + [phi_kk]
        out.append(phi_kk)
        phi_prev = phi
    return out


def autocorrelation(series: DataFrame, max_lag: int = 48) -> DataFrame:
    m = series.agg(F.avg("x")).first()[0]
    d = series.select("t", (F.col("x") - F.lit(m)).alias("d"))
    sums = _lag_products(d, max_lag).groupBy("lag").agg(F.sum(F.col("d") * F.col("d2")).alias("s"))
    by_lag = {r["lag"]: r["s"] for r in sums.collect()}
    acf = [by_lag.get(k, 0.0) / by_lag[0] for k in range(max_lag + 1)]
    pacf = pacf_from_acf(acf)
    rows = [(k, float(acf[k]), float(pacf[k])) for k in range(max_lag + 1)]
    return series.sparkSession.createDataFrame(rows, "lag int, acf double, pacf double")


def demand_autocorrelation(spark: SparkSession, root: str, max_lag: int = 48) -> DataFrame:
    """ACF and PACF of the hourly ride count series for lags 0..max_lag."""
    return autocorrelation(hourly_series(current_rides(spark, root)), max_lag)


def decompose(series: DataFrame, period: int = 24) -> DataFrame:
    """Additive decomposition: centred 2x``period`` moving-average trend, mean daily
    seasonal profile (centred to sum to zero) and remainder.  Trend is null for
    the first and last half period, as in the classical method."""
    half = period // 2
    weights = [(o, (0.5 if abs(o) == half else 1.0) / period) for o in range(-half, half + 1)]
    offs = F.explode(F.array(*[F.struct(F.lit(o).alias("o"), F.lit(w).alias("w")) for o, w in weights]))
    left = series.select("t", offs.alias("ow")).select("t", "ow.o", "ow.w")
    right = series.select(F.col("t").alias("t2"), F.col("x").alias("x2"))
    trend = (left.join(right, F.col("t") + F.col("o") == F.col("t2"))
             .groupBy("t").agg(F.sum(F.col("w") * F.col("x2")).alias("trend"), F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") == len(weights)).select("t", "trend"))
    s = series.join(trend, "t", "left").withColumn("pos", F.hour("hour") % period)
    prof = s.groupBy("pos").agg(F.avg(F.col("x") - F.col("trend")).alias("raw_season"))
    centre = prof.agg(F.avg("raw_season")).first()[0] or 0.0
    prof = prof.select("pos", (F.col("raw_season") - F.lit(centre)).alias("seasonal"))
    out = s.join(F.broadcast(prof), "pos").select(
        "hour", F.col("x").alias("rides"), "trend", "seasonal",
        (F.col("x") - F.col("trend") - F.col("seasonal")).alias("remainder"),
        (F.col("x") - F.col("seasonal")).alias("adjusted"))
    return out


def demand_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rides split into trend, daily season and remainder.

    The weekday means of the raw and the seasonally adjusted counts are
    written beside it as a small report table.
    """
    parts = decompose(hourly_series(current_rides(spark, root)))
    persist_result(parts.groupBy(weekday0("hour").alias("weekday")).agg(
        F.avg("rides").alias("mean_rides"), F.avg("adjusted").alias("mean_adjusted")), "demand_weekday_means")
    return parts


FOURIER_ORDER = 3


def _regressors(series: DataFrame, weather: DataFrame) -> tuple[DataFrame, list[str]]:
    """Trend, daily and weekly Fourier terms and weather for each hour of the series."""
    import math

    cols = {"trend": F.col("t").cast("double")}
    hod = F.hour("hour").cast("double")
    how = (F.weekday(F.to_date("hour")) * 24 + F.hour("hour")).cast("double")
    for k in range(1, FOURIER_ORDER + 1):
        cols[f"day_sin_{k}"] = F.sin(F.lit(2 * math.pi * k / 24) * hod)
        cols[f"day_cos_{k}"] = F.cos(F.lit(2 * math.pi * k / 24) * hod)
        cols[f"week_sin_{k}"] = F.sin(F.lit(2 * math.pi * k / 168) * how)
        cols[f"week_cos_{k}"] = F.cos(F.lit(2 * math.pi * k / 168) * how)
    out = series.join(F.broadcast(weather), "hour", "left").withColumns(cols)
    return out, [*cols, "temp", "prcp"]


def _fit_predict(data: DataFrame, names: list[str], origin: int, horizon: int):
    """Fit on hours before ``origin``; predict the next ``horizon`` hours with a 95% interval."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    past = data.where(F.col("t") < origin)
    means = past.agg(F.avg("temp").alias("temp"), F.avg("prcp").alias("prcp")).first()
    filled = data.fillna({"temp": float(means["temp"] or 0.0), "prcp": float(means["prcp"] or 0.0)})
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(filled)
    model = LinearRegression(featuresCol="features", labelCol="x").fit(vec.where(F.col("t") < origin))
    sigma = model.summary.rootMeanSquaredError
    ahead = vec.where((F.col("t") >= origin) & (F.col("t") < origin + horizon))
    return model.transform(ahead).select(
        "hour", (F.col("t") - origin + 1).cast("int").alias("horizon"), F.col("x").alias("actual"),
        F.col("prediction").alias("forecast"), (F.col("prediction") - 1.96 * sigma).alias("lower"),
        (F.col("prediction") + 1.96 * sigma).alias("upper"))


def demand_trend_forecast(spark: SparkSession, root: str, horizon: int = 168, origins: int = 4) -> DataFrame:
    """Forecast of the city-wide hourly ride count over the last ``horizon`` hours.

    Linear regression on trend, daily and weekly Fourier terms, temperature and
    precipitation, with 95% intervals from the training residual spread.
    Rolling-origin errors (``origins`` forecasts, each ``horizon`` hours apart,
    ending at the last hour) are written per horizon beside the result.
    """
    from urbanflow.plans.weather import city_weather

    s = hourly_series(current_rides(spark, root))
    data, names = _regressors(s, city_weather(spark, root).select("hour", "temp", "prcp"))
    data = cut_lineage(data)
    n = data.agg(F.max("t")).first()[0] + 1
    runs = []
    for i in range(origins):
        origin = n - horizon * (i + 1)
        if origin <= horizon:
            break
        runs.append(_fit_predict(data, names, origin, horizon).withColumn("origin", F.lit(i)))
    allruns = runs[0]
    for r in runs[1:]:
        allruns = allruns.unionByName(r)
    err = F.col("forecast") - F.col("actual")
    persist_result(allruns.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("origins"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")).alias("coverage")),
        "demand_forecast_horizon_errors")
    return runs[0]
