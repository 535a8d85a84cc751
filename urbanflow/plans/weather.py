"""Hourly weather jobs: cleaning, regular series, coverage and daylight."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.functions.text import nan_to_null
from urbanflow.functions.time import year_month
from urbanflow.sources.tables import persist_result, read_table

WEATHER_MEASURES = ["temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "coco"]
# Weather station whose observations stand for the whole city in the panels.
CITY_STATION = "7254K"


def clean_weather(raw: DataFrame) -> DataFrame:
    """One row per station and hour; each measure is the mean of its distinct values.

    NaN is treated as missing, exact repeats do not count twice, and a revised
    observation is averaged with the original.
    """
    vals = raw.select("station_id", "time", *[nan_to_null(m).alias(m) for m in WEATHER_MEASURES])
    return vals.groupBy("station_id", "time").agg(
        *[F.try_divide(F.sum_distinct(m), F.count_distinct(m)).alias(m) for m in WEATHER_MEASURES])


def cleaned_weather(spark: SparkSession, root: str) -> DataFrame:
    return clean_weather(read_table(spark, root, "weather_hourly"))


def city_weather(spark: SparkSession, root: str, station: str = CITY_STATION) -> DataFrame:
    """Cleaned hourly weather of the city station, filtered before cleaning."""
    raw = read_table(spark, root, "weather_hourly").where(F.col("station_id") == station)
    return clean_weather(raw).drop("station_id").withColumnRenamed("time", "hour")


def weather_hourly_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the cleaned hourly weather table."""
    return persist_result(cleaned_weather(spark, root), "weather_clean")


WEATHER_CLEAN_SQL = "SELECT station_id, time, " + ", ".join(
    f"avg(DISTINCT CASE WHEN isnan({m}) THEN NULL ELSE {m} END) AS {m}" for m in WEATHER_MEASURES
) + " FROM weather_hourly GROUP BY station_id, time"
WEATHER_HOURLY_INGEST_SQL = WEATHER_CLEAN_SQL


def weather_hourly_regular(spark: SparkSession, root: str) -> DataFrame:
    """Every hour from each site's first to last observation, empty hours kept."""
    w = cleaned_weather(spark, root)
    sites = read_table(spark, root, "weather_sites").select("station_id", "name")
    span = w.groupBy("station_id").agg(F.min("time").alias("lo"), F.max("time").alias("hi"))
    spine = span.select("station_id", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("time"))
    j = spine.join(w.select("station_id", "time", "temp", "prcp", F.lit(True).alias("_o")),
                   ["station_id", "time"], "left").join(sites, "station_id", "left")
    return j.select("station_id", "time", "name", F.to_date("time").alias("date"),
                    F.hour("time").alias("hour_of_day"), "temp", "prcp",
                    F.coalesce("prcp", F.lit(0.0)).alias("prcp_filled"),
                    F.coalesce("_o", F.lit(False)).alias("observed"))


WEATHER_HOURLY_REGULAR_SQL = "WITH w AS (" + WEATHER_CLEAN_SQL + """),
span AS (SELECT station_id, min(time) lo, max(time) hi FROM w GROUP BY 1),
spine AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS time FROM span)
SELECT s.station_id, s.time, ws.name, CAST(s.time AS DATE) AS date, CAST(hour(s.time) AS INTEGER) AS hour_of_day,
       w.temp, w.prcp, coalesce(w.prcp, 0.0) AS prcp_filled, w.station_id IS NOT NULL AS observed
FROM spine s LEFT JOIN w USING (station_id, time) LEFT JOIN weather_sites ws ON ws.station_id = s.station_id
"""


def weather_monthly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per site and month: days with observations, mean and minimum hours per day."""
    per_day = (cleaned_weather(spark, root)
               .groupBy("station_id", F.to_date("time").alias("d")).agg(F.count(F.lit(1)).alias("h")))
    return per_day.groupBy("station_id", year_month("d").alias("year_month")).agg(
        F.count(F.lit(1)).alias("days_present"), F.avg("h").alias("mean_hours"), F.min("h").alias("min_hours"))


WEATHER_MONTHLY_COVERAGE_SQL = "WITH w AS (" + WEATHER_CLEAN_SQL + """),
d AS (SELECT station_id, CAST(time AS DATE) AS d, count(*) AS h FROM w GROUP BY 1, 2)
SELECT station_id, strftime(d, '%Y-%m') AS year_month, count(*) AS days_present, avg(h) AS mean_hours,
       min(h) AS min_hours FROM d GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- daylight
# Solar position after the NOAA solar calculator equations (Meeus, Astronomical
# Algorithms).  The arithmetic runs vectorized in NumPy inside each task.

def _sun(t):
    rad = np.radians
    l0 = np.mod(280.46646 + t * (36000.76983 + t * 0.0003032), 360.0)
    m = 357.52911 + t * (35999.05029 - t * 0.0001537)
    e = 0.016708634 - t * (0.000042037 + t * 0.0000001267)
    c = (np.sin(rad(m)) * (1.914602 - t * (0.004817 + t * 0.000014))
         + np.sin(rad(2 * m)) * (0.019993 - t * 0.000101) + np.sin(rad(3 * m)) * 0.000289)
    omega = 125.04 - 1934.136 * t
    app = l0 + c - 0.00569 - 0.00478 * np.sin(rad(omega))
    eps0 = 23.0 + (26.0 + (21.448 - t * (46.815 + t * (0.00059 - t * 0.001813))) / 60.0) / 60.0
    eps = eps0 + 0.00256 * np.cos(rad(omega))
    decl = np.degrees(np.arcsin(np.sin(rad(eps)) * np.sin(rad(app))))
    y = np.tan(rad(eps / 2)) ** 2
    eqt = 4 * np.degrees(y * np.sin(2 * rad(l0)) - 2 * e * np.sin(rad(m))
                         + 4 * e * y * np.sin(rad(m)) * np.cos(2 * rad(l0))
                         - 0.5 * y * y * np.sin(4 * rad(l0)) - 1.25 * e * e * np.sin(2 * rad(m)))
    return eqt, decl


def _jc(jd):
    return (jd - 2451545.0) / 36525.0


def _event(jd0, lat, lon, zenith, sign):
    """Minutes after 00:00 UTC of the day starting at jd0 (NaN without a solution)."""
    def once(t):
        eqt, decl = _sun(t)
        arg = (np.cos(np.radians(zenith)) / (np.cos(np.radians(lat)) * np.cos(np.radians(decl)))
               - np.tan(np.radians(lat)) * np.tan(np.radians(decl)))
        ha = np.where(np.abs(arg) <= 1, np.degrees(np.arccos(np.clip(arg, -1, 1))), np.nan)
        return 720.0 - 4 * lon - 4 * sign * ha - eqt
    first = once(_jc(jd0))
    return once(_jc(jd0 + first / 1440.0))


def _noon(jd0, lat, lon, zenith=None, sign=None):
    eqt, _ = _sun(_jc(jd0 + 0.5 - lon / 360.0))
    return 720.0 - 4 * lon - eqt


def _on_date(fn, jd0, *args):
    """The event that falls on the UTC date itself: the day's own, else a neighbour's.

    Where an event drifts past midnight, a date can have none; it then gets its
    day's own event, minutes outside the date.
    """
    out = np.full(len(jd0), np.nan)
    for shift in (0, -1, 1):
        m = fn(jd0 + shift, *args) + 1440.0 * shift
        ok = np.isnan(out) & (m >= 0) & (m < 1440)
        out = np.where(ok, m, out)
    return np.where(np.isnan(out), fn(jd0, *args), out)


SOLAR_SCHEMA = T.StructType([T.StructField(n, T.DoubleType()) for n in ("dawn", "sunrise", "noon", "sunset", "dusk")])


@F.pandas_udf(SOLAR_SCHEMA)
def _solar_minutes(days: pd.Series, lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
    jd0 = days.to_numpy(dtype=float) + 2440587.5
    la, lo = lat.to_numpy(dtype=float), lon.to_numpy(dtype=float)
    return pd.DataFrame({
        "dawn": _on_date(_event, jd0, la, lo, 96.0, 1),
        "sunrise": _on_date(_event, jd0, la, lo, 90.833, 1),
        "noon": _on_date(_noon, jd0, la, lo),
        "sunset": _on_date(_event, jd0, la, lo, 90.833, -1),
        "dusk": _on_date(_event, jd0, la, lo, 96.0, -1),
    })


def solar_table(site_dates: DataFrame) -> DataFrame:
    """Dawn, sunrise, noon, sunset, dusk (UTC) and daylight hours per site and date.

    Input columns: station_id, date, latitude, longitude.  Sunrise and sunset
    use zenith 90.833 degrees, dawn and dusk civil twilight at 96 degrees.
    Each event is the one that falls on the given UTC date, or the day's own where
    it drifts past midnight.  Dates on which the sun does not cross one of the
    zeniths are dropped.
    """
    days = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    ev = site_dates.select("station_id", "date", _solar_minutes(days, "latitude", "longitude").alias("m"))
    ev = ev.select("station_id", "date", "m.*").replace(
        float("nan"), None).dropna()
    base = F.col("date").cast("timestamp_ntz")

    def ts(c):
        return F.timestamp_add("MICROSECOND", F.round(F.col(c) * 60e6).cast("bigint"), base)

    return ev.select("station_id", "date", ts("dawn").alias("dawn"), ts("sunrise").alias("sunrise"),
                     ts("noon").alias("noon"), ts("sunset").alias("sunset"), ts("dusk").alias("dusk"),
                     F.pmod((F.col("sunset") - F.col("sunrise")) / 60.0, F.lit(24.0)).alias("daylight_h"))


def daylight_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Solar events per weather site for every UTC date on which it has observations."""
    dates = read_table(spark, root, "weather_hourly").select("station_id", F.to_date("time").alias("date")).distinct()
    sites = read_table(spark, root, "weather_sites").select("station_id", "latitude", "longitude")
    return solar_table(dates.join(sites, "station_id"))


def monthly_daylight(solar: DataFrame) -> DataFrame:
    """Mean daylight hours per site and month of the year; each date counts once."""
    days = solar.groupBy("station_id", "date").agg(F.max("daylight_h").alias("daylight_h"))
    return days.groupBy("station_id", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("daylight_h").alias("daylight_h"))


def monthly_mean_daylight(spark: SparkSession, root: str) -> DataFrame:
    """Mean daylight hours per weather site and month of the year, over its observed dates."""
    return monthly_daylight(daylight_enrichment(spark, root))
