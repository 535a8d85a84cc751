"""Bike-share jobs: trip cleaning, station-hour panels, reports and tract demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.functions.text import squish
from urbanflow.functions.time import (WEEKDAY_NAMES, demand_day_part, floor_hour, is_weekend, rush_hour,
                                      weekday0)
from urbanflow.operators.spatial import assign_polygons, tract_rings
from urbanflow.plans.weather import CITY_STATION, WEATHER_CLEAN_SQL, city_weather
from urbanflow.sources.tables import persist_result, read_table

# Canonical rider types of the bike feed.
RIDER_TYPES = ["Annual Member", "Casual Member"]
# Upper ends (°C) of the temperature bands of the weather report; a band holds its upper end.
TEMP_BANDS = [0, 10, 20, 30]
TEMP_BAND_LABELS = [f"up to {TEMP_BANDS[0]}", *[f"over {a} to {b}" for a, b in zip(TEMP_BANDS, TEMP_BANDS[1:])], f"over {TEMP_BANDS[-1]}"]


def bike_trips(spark: SparkSession, root: str) -> DataFrame:
    """Bike trips with exact repeated rows counted once."""
    return read_table(spark, root, "bike_trips").distinct()


def normalize_rider_type(c) -> F.Column:
    t = F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return F.when(t == "annual member", RIDER_TYPES[0]).when(t == "casual member", RIDER_TYPES[1])


def drop_reason() -> F.Column:
    d = F.col("trip_duration_s")
    return (F.when(d < 60, "duration_under_60s").when(d > 86400, "duration_over_1d")
            .when(F.col("end_station_id").isNull(), "end_station_missing"))


CLEAN_BIKE_COLUMNS = ["trip_id", "trip_duration_s", "start_station_id", "start_time", "start_station_name",
                      "end_station_id", "end_time", "bike_id", "user_type", "model"]


def clean_bikes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept trips, dropped rows with a reason) after removing exact repeats."""
    d = raw.distinct().withColumn("reason", drop_reason())
    kept = (d.where(F.col("reason").isNull())
            .withColumn("user_type", normalize_rider_type("user_type"))
            .withColumn("start_station_name", squish("start_station_name"))
            .withColumn("end_station_name", squish("end_station_name")))
    return kept.select(*CLEAN_BIKE_COLUMNS), d.where(F.col("reason").isNotNull())


def cleaned_bikes(spark: SparkSession, root: str) -> DataFrame:
    return clean_bikes(read_table(spark, root, "bike_trips"))[0]


def bike_trips_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned bike trip table and the dropped-row counts per reason."""
    raw = read_table(spark, root, "bike_trips")
    kept, dropped = clean_bikes(raw)
    out = persist_result(kept, "bikes_clean")
    repeats = raw.count() - raw.distinct().count()
    counts = dropped.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).unionByName(
        spark.createDataFrame([("exact_repeat", repeats)], "reason string, rows bigint"))
    persist_result(counts, "bikes_dropped_counts")
    return out


CLEAN_BIKES_CTE = """
bt AS (SELECT DISTINCT * FROM bike_trips),
cb AS (SELECT trip_id, trip_duration_s, start_station_id, start_time,
              regexp_replace(regexp_replace(start_station_name, '\\s+', ' ', 'g'), '^ | $', '', 'g') AS start_station_name,
              end_station_id, end_time, bike_id,
              CASE lower(regexp_replace(user_type, '^\\s+|\\s+$', '', 'g')) WHEN 'annual member' THEN 'Annual Member'
                   WHEN 'casual member' THEN 'Casual Member' END AS user_type, model
       FROM bt WHERE trip_duration_s >= 60 AND trip_duration_s <= 86400 AND end_station_id IS NOT NULL)
"""
BIKE_TRIPS_INGEST_SQL = "WITH " + CLEAN_BIKES_CTE + "SELECT * FROM cb"


def hourly_rider_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean / median minutes by start hour, rider type and weekend."""
    b = cleaned_bikes(spark, root)
    mins = F.col("trip_duration_s") / 60.0
    return b.groupBy(F.hour("start_time").alias("hour"), "user_type", is_weekend("start_time").alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(mins).alias("mean_min"),
        F.percentile(mins, F.lit(0.5)).alias("median_min"))


HOURLY_RIDER_PROFILE_SQL = "WITH " + CLEAN_BIKES_CTE + """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, user_type, isodow(start_time) >= 6 AS is_weekend, count(*) AS trips,
       avg(trip_duration_s / 60.0) AS mean_min, quantile_cont(trip_duration_s / 60.0, 0.5) AS median_min
FROM cb GROUP BY 1, 2, 3
"""


def top_stations_by_user_type(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n busiest start stations per rider type with each station's usual name."""
    b = cleaned_bikes(spark, root)
    names = (b.groupBy("start_station_id", "start_station_name").count()
             .groupBy("start_station_id").agg(
                 F.min_by("start_station_name", F.struct(-F.col("count"), F.col("start_station_name"))).alias("station_name")))
    per = b.groupBy("user_type", "start_station_id").agg(F.count(F.lit(1)).alias("trips"))
    ranked = per.withColumn("rank", F.row_number().over(
        Window.partitionBy("user_type").orderBy(F.desc("trips"), F.asc("start_station_id")))).where(F.col("rank") <= n)
    return ranked.join(names, "start_station_id").select(
        "user_type", F.col("rank").cast("int"), F.col("start_station_id").alias("station_id"), "station_name", "trips")


TOP_STATIONS_BY_USER_TYPE_SQL = "WITH " + CLEAN_BIKES_CTE + """,
nm AS (SELECT start_station_id, arg_min(start_station_name, (-n, start_station_name)) AS station_name
       FROM (SELECT start_station_id, start_station_name, count(*) AS n FROM cb GROUP BY 1, 2) GROUP BY 1),
per AS (SELECT user_type, start_station_id, count(*) AS trips FROM cb GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_type ORDER BY trips DESC, start_station_id) AS INTEGER) AS rank FROM per)
SELECT user_type, rank, start_station_id AS station_id, station_name, trips FROM r JOIN nm USING (start_station_id) WHERE rank <= 5
"""


def value_frequency_report(spark: SparkSession, root: str) -> DataFrame:
    """Frequency, share, cardinality and missing share of rider type and bike model values."""
    raw = read_table(spark, root, "bike_trips")
    lf = raw.select(F.explode(F.array(
        F.struct(F.lit("user_type").alias("column_name"), F.col("user_type").alias("value")),
        F.struct(F.lit("model").alias("column_name"), F.col("model").alias("value")))).alias("v")).select("v.*")
    counts = lf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name")
    nonnull = F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).over(w)
    total = F.sum("count").over(w)
    return counts.select(
        "column_name", "value", "count",
        F.when(F.col("value").isNotNull(), F.lit(100.0) * F.col("count") / nonnull).alias("pct"),
        F.count("value").over(w).alias("cardinality"),
        (F.lit(100.0) * F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))).over(w), F.lit(0)) / total)
        .alias("missing_pct"))


VALUE_FREQUENCY_REPORT_SQL = """
WITH lf AS (SELECT 'user_type' AS column_name, user_type AS value FROM bike_trips
            UNION ALL SELECT 'model', model FROM bike_trips),
c AS (SELECT column_name, value, count(*) AS count FROM lf GROUP BY 1, 2)
SELECT column_name, value, count,
  CASE WHEN value IS NOT NULL THEN 100.0 * count / sum(CASE WHEN value IS NOT NULL THEN count END) OVER (PARTITION BY column_name) END AS pct,
  count(value) OVER (PARTITION BY column_name) AS cardinality,
  100.0 * coalesce(sum(CASE WHEN value IS NULL THEN count END) OVER (PARTITION BY column_name), 0) / sum(count) OVER (PARTITION BY column_name) AS missing_pct
FROM c
"""


def weekday_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips per weekday (Monday 0) and start hour, all 168 cells present."""
    b = bike_trips(spark, root)
    counts = b.groupBy(weekday0("start_time").alias("weekday"), F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    cells = spark.range(168).select((F.col("id") / 24).cast("int").alias("weekday"),
                                    (F.col("id") % 24).cast("int").alias("hour"))
    names = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("weekday") + 1)
    return (cells.join(F.broadcast(counts), ["weekday", "hour"], "left")
            .select("weekday", names.alias("weekday_name"), "hour",
                    F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


WEEKDAY_HOUR_MATRIX_SQL = """
WITH bt AS (SELECT DISTINCT * FROM bike_trips),
c AS (SELECT isodow(start_time) - 1 AS weekday, hour(start_time) AS hour, count(*) AS trips FROM bt GROUP BY 1, 2),
cells AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(7) t(w), range(24) u(h))
SELECT cells.weekday, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][cells.weekday + 1] AS weekday_name,
       cells.hour, CAST(coalesce(trips, 0) AS BIGINT) AS trips
FROM cells LEFT JOIN c ON cells.weekday = c.weekday AND cells.hour = c.hour
"""


def iqr_trim(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Bike trips whose duration lies inside the raw-scale IQR fences (inclusive)."""
    b = bike_trips(spark, root)
    q = b.agg(F.percentile("trip_duration_s", F.array(F.lit(0.25), F.lit(0.75))).alias("q")).first()["q"]
    iqr = q[1] - q[0]
    lo, hi = q[0] - k * iqr, q[1] + k * iqr
    return b.where(F.col("trip_duration_s").between(lo, hi)).select(
        "trip_id", "trip_duration_s", F.lit(lo).alias("lower_fence"), F.lit(hi).alias("upper_fence"))


IQR_TRIM_SQL = """
WITH bt AS (SELECT DISTINCT * FROM bike_trips),
q AS (SELECT quantile_cont(trip_duration_s, 0.25) AS q1, quantile_cont(trip_duration_s, 0.75) AS q3 FROM bt),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT trip_id, trip_duration_s, lower_fence, upper_fence FROM bt, f
WHERE trip_duration_s >= lower_fence AND trip_duration_s <= upper_fence
"""


# --------------------------------------------------------------------------- panels

def _hour_bounds(df: DataFrame, lo_col: str, hi_col: str):
    b = df.agg(F.min(floor_hour(lo_col)).alias("lo"), F.max(floor_hour(hi_col)).alias("hi")).first()
    return b["lo"], b["hi"]


def _spine(ids: DataFrame, id_col: str, lo, hi) -> DataFrame:
    """Every id at every hour from lo to hi, made by exploding an hour sequence per id."""
    return ids.select(id_col, F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 HOUR"))).alias("hour"))


def station_netflow(b: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Dense station-hour departures, arrivals, net flow, coordinates and city weather."""
    lo, hi = _hour_bounds(b, "start_time", "end_time")
    ids = (b.select(F.col("start_station_id").alias("station_id"))
           .union(b.where(F.col("end_station_id").isNotNull()).select(F.col("end_station_id").alias("station_id")))
           .distinct())
    sides = F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), floor_hour("start_time").alias("hour"),
                 F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("end_station_id").alias("station_id"), floor_hour("end_time").alias("hour"),
                 F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("s")
    flows = (b.select(sides).select("s.*").where(F.col("station_id").isNotNull())
             .groupBy("station_id", "hour").agg(F.sum("o").alias("outflow"), F.sum("i").alias("inflow")))
    panel = _spine(ids, "station_id", lo, hi).join(flows, ["station_id", "hour"], "left")
    out, inn = F.coalesce("outflow", F.lit(0)).cast("bigint"), F.coalesce("inflow", F.lit(0)).cast("bigint")
    panel = panel.select("station_id", "hour", out.alias("outflow"), inn.alias("inflow"))
    return (panel.join(stations.select(F.col("station_id"), "lat", "lon"), "station_id", "left")
            .join(weather.select("hour", "temp", "prcp"), "hour", "left")
            .select("station_id", "hour", "outflow", "inflow", (F.col("inflow") - F.col("outflow")).alias("net"),
                    F.when((F.col("outflow") > 0) | (F.col("inflow") > 0), "Active").otherwise("Not Active").alias("status"),
                    "lat", "lon", "temp", "prcp"))


def station_netflow_panel(spark: SparkSession, root: str) -> DataFrame:
    """Dense station-by-hour panel of departures, arrivals and net flow."""
    return station_netflow(bike_trips(spark, root), read_table(spark, root, "bike_stations"),
                           city_weather(spark, root))


STATION_NETFLOW_PANEL_SQL = "WITH w AS (" + WEATHER_CLEAN_SQL + """),
cw AS (SELECT time AS hour, temp, prcp FROM w WHERE station_id = '""" + CITY_STATION + """'),
bt AS (SELECT DISTINCT * FROM bike_trips),
b AS (SELECT date_trunc('hour', min(start_time)) lo, date_trunc('hour', max(end_time)) hi FROM bt),
ids AS (SELECT start_station_id AS station_id FROM bt UNION SELECT end_station_id FROM bt WHERE end_station_id IS NOT NULL),
spine AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM ids, b),
o AS (SELECT start_station_id AS station_id, date_trunc('hour', start_time) AS hour, count(*) AS n FROM bt GROUP BY 1, 2),
i AS (SELECT end_station_id AS station_id, date_trunc('hour', end_time) AS hour, count(*) AS n FROM bt
      WHERE end_station_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT s.station_id, s.hour, coalesce(o.n, 0) AS outflow, coalesce(i.n, 0) AS inflow
      FROM spine s LEFT JOIN o USING (station_id, hour) LEFT JOIN i USING (station_id, hour))
SELECT p.station_id, p.hour, p.outflow, p.inflow, p.inflow - p.outflow AS net,
       CASE WHEN p.outflow > 0 OR p.inflow > 0 THEN 'Active' ELSE 'Not Active' END AS status,
       st.lat, st.lon, cw.temp, cw.prcp
FROM p LEFT JOIN bike_stations st ON st.station_id = p.station_id LEFT JOIN cw ON cw.hour = p.hour
"""


def station_start_stock(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day, the range of bikes at midnight with which no hour runs empty or overfills.

    ``least_start`` keeps every hour's end at 0 bikes or more, ``most_start`` at the
    station's capacity or less; stations without a known capacity have no upper bound.
    """
    panel = station_netflow_panel(spark, root).select("station_id", F.to_date("hour").alias("date"), "hour", "net")
    so_far = F.sum("net").over(Window.partitionBy("station_id", "date").orderBy("hour"))
    days = panel.withColumn("so_far", so_far).groupBy("station_id", "date").agg(
        F.sum("net").alias("net"), F.greatest(F.lit(0), -F.min("so_far")).alias("least_start"),
        F.greatest(F.lit(0), F.max("so_far")).alias("rise"))
    capacity = read_table(spark, root, "bike_stations").select("station_id", "capacity")
    return days.join(capacity, "station_id", "left").select(
        "station_id", "date", "net", "least_start", (F.col("capacity") - F.col("rise")).alias("most_start"),
        (F.col("least_start") <= F.col("capacity") - F.col("rise")).alias("feasible"))


STATION_START_STOCK_SQL = "WITH panel AS (" + STATION_NETFLOW_PANEL_SQL + """),
h AS (SELECT station_id, CAST(hour AS DATE) AS date, net,
             sum(net) OVER (PARTITION BY station_id, CAST(hour AS DATE) ORDER BY hour) AS s FROM panel),
d AS (SELECT station_id, date, sum(net)::BIGINT AS net, min(s)::BIGINT AS low, max(s)::BIGINT AS high FROM h GROUP BY 1, 2),
r AS (SELECT d.station_id, date, net, greatest(0, -low) AS least_start,
             CASE WHEN capacity IS NOT NULL THEN least(capacity, capacity - high) END AS most_start
      FROM d LEFT JOIN bike_stations b ON b.station_id = d.station_id)
SELECT *, least_start <= most_start AS feasible FROM r
"""


def outflow_panel(b: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Station-hour outflow with modal rider type and model, calendar, weather and moving averages.

    All windows share one partitioning (station) so the panel is shuffled once.
    """
    lo, hi = _hour_bounds(b, "start_time", "start_time")
    ids = b.select(F.col("start_station_id").alias("station_id")).distinct()
    per = (b.withColumn("hour", floor_hour("start_time"))
           .groupBy(F.col("start_station_id").alias("station_id"), "hour")
           .agg(F.count("bike_id").alias("outflow"), F.mode("user_type", True).alias("user_type"),
                F.mode("model", True).alias("model")))
    p = _spine(ids, "station_id", lo, hi).join(per, ["station_id", "hour"], "left")
    w = Window.partitionBy("station_id").orderBy("hour")
    fwd = w.rowsBetween(Window.unboundedPreceding, 0)
    # Backward fill as a running "last" in descending order: an unbounded
    # following frame would be re-evaluated for every row.
    back = Window.partitionBy("station_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, 0)
    fill = lambda c: F.coalesce(F.last(c, True).over(fwd), F.last(c, True).over(back))
    # Trailing means from one running sum: (sum to this hour - sum to n hours
    # earlier) / rows in the frame.  Integer sums keep this exact and linear in
    # the rows, where a sliding frame re-aggregates every row's n values.
    ma = lambda n: ((F.col("_cs") - F.coalesce(F.lag("_cs", n).over(w), F.lit(0)))
                    / F.least(F.col("_rn"), F.lit(n)))
    p = p.select("station_id", "hour", F.coalesce("outflow", F.lit(0)).cast("bigint").alias("outflow"),
                 "user_type", "model")
    p = p.select("*", F.sum("outflow").over(fwd).alias("_cs"), F.row_number().over(w).alias("_rn"))
    p = p.select("station_id", "hour", "outflow", fill("user_type").alias("user_type"), fill("model").alias("model"),
                 ma(3).alias("ma_3"), ma(24).alias("ma_24"), ma(168).alias("ma_168"))
    h = F.col("hour")
    return (p.join(stations.select("station_id", "lat", "lon"), "station_id", "left")
            .join(weather.select("hour", "temp"), "hour", "left")
            .select("station_id", "hour", "outflow", "user_type", "model", "lat", "lon",
                    F.year(h).alias("year"), F.month(h).alias("month"), F.dayofmonth(h).alias("day"),
                    F.hour(h).alias("hour_of_day"), weekday0(h).alias("weekday"), is_weekend(h).alias("is_weekend"),
                    rush_hour(F.hour(h)).alias("rush"), demand_day_part(F.hour(h)).alias("day_part"),
                    "temp", "ma_3", "ma_24", "ma_168"))


def outflow_panel_of(spark: SparkSession, root: str) -> DataFrame:
    return outflow_panel(bike_trips(spark, root), read_table(spark, root, "bike_stations"), city_weather(spark, root))


def station_hour_outflow_panel(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the station-hour outflow panel used for forecasting."""
    return persist_result(outflow_panel_of(spark, root), "station_hour_outflow_panel")


STATION_HOUR_OUTFLOW_PANEL_SQL = "WITH w AS (" + WEATHER_CLEAN_SQL + """),
cw AS (SELECT time AS hour, temp FROM w WHERE station_id = '""" + CITY_STATION + """'),
bt AS (SELECT DISTINCT * FROM bike_trips),
b AS (SELECT date_trunc('hour', min(start_time)) lo, date_trunc('hour', max(start_time)) hi FROM bt),
ids AS (SELECT DISTINCT start_station_id AS station_id FROM bt),
spine AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM ids, b),
ut AS (SELECT station_id, hour, arg_min(user_type, (-n, user_type)) AS user_type FROM
        (SELECT start_station_id AS station_id, date_trunc('hour', start_time) AS hour, user_type, count(*) n
         FROM bt WHERE user_type IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
md AS (SELECT station_id, hour, arg_min(model, (-n, model)) AS model FROM
        (SELECT start_station_id AS station_id, date_trunc('hour', start_time) AS hour, model, count(*) n
         FROM bt WHERE model IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
o AS (SELECT start_station_id AS station_id, date_trunc('hour', start_time) AS hour, count(bike_id) AS n FROM bt GROUP BY 1, 2),
p AS (SELECT s.station_id, s.hour, coalesce(o.n, 0) AS outflow, ut.user_type AS ut0, md.model AS md0
      FROM spine s LEFT JOIN o USING (station_id, hour) LEFT JOIN ut USING (station_id, hour) LEFT JOIN md USING (station_id, hour)),
f AS (SELECT *,
  coalesce(last_value(ut0 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(ut0 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS user_type,
  coalesce(last_value(md0 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(md0 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS model,
  avg(outflow) OVER (PARTITION BY station_id ORDER BY hour ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma_3,
  avg(outflow) OVER (PARTITION BY station_id ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS ma_24,
  avg(outflow) OVER (PARTITION BY station_id ORDER BY hour ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS ma_168
  FROM p)
SELECT f.station_id, f.hour, f.outflow, f.user_type, f.model, st.lat, st.lon,
  CAST(year(f.hour) AS INTEGER) AS year, CAST(month(f.hour) AS INTEGER) AS month, CAST(day(f.hour) AS INTEGER) AS day,
  CAST(hour(f.hour) AS INTEGER) AS hour_of_day, CAST(isodow(f.hour) - 1 AS INTEGER) AS weekday, isodow(f.hour) >= 6 AS is_weekend,
  (hour(f.hour) BETWEEN 7 AND 9) OR (hour(f.hour) BETWEEN 16 AND 18) AS rush,
  CASE WHEN hour(f.hour) <= 5 THEN 'Late_Night' WHEN hour(f.hour) <= 11 THEN 'Morning' WHEN hour(f.hour) <= 16 THEN 'Midday'
       WHEN hour(f.hour) <= 20 THEN 'Evening' ELSE 'Night' END AS day_part,
  cw.temp, f.ma_3, f.ma_24, f.ma_168
FROM f LEFT JOIN bike_stations st ON st.station_id = f.station_id LEFT JOIN cw ON cw.hour = f.hour
"""


# --------------------------------------------------------------------------- panel reports

def panel_density(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of the netflow panel against stations x days x 24 and its active share."""
    p = station_netflow_panel(spark, root)
    a = p.agg(F.count_distinct("station_id").alias("stations"), F.count_distinct(F.to_date("hour")).alias("days"),
              F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == "Active").alias("_active"))
    exp = F.col("stations") * F.col("days") * 24
    return a.select("stations", "days", "rows", exp.alias("expected"),
                    (F.lit(100.0) * F.col("rows") / exp).alias("coverage_pct"),
                    (F.lit(100.0) * F.col("_active") / F.col("rows")).alias("active_pct"))


NETFLOW_CTE = "np AS (" + STATION_NETFLOW_PANEL_SQL.replace("WITH w AS (", "SELECT * FROM (WITH w AS (", 1) + "))"

PANEL_DENSITY_SQL = "WITH " + NETFLOW_CTE + """
SELECT count(DISTINCT station_id) AS stations, count(DISTINCT CAST(hour AS DATE)) AS days, count(*) AS rows,
       count(DISTINCT station_id) * count(DISTINCT CAST(hour AS DATE)) * 24 AS expected,
       100.0 * count(*) / (count(DISTINCT station_id) * count(DISTINCT CAST(hour AS DATE)) * 24) AS coverage_pct,
       100.0 * count(*) FILTER (WHERE status = 'Active') / count(*) AS active_pct
FROM np
"""


def rider_type_outflow_share(spark: SparkSession, root: str) -> DataFrame:
    """Outflow (trips with a bike id) and its percent per rider type and per bike model."""
    b = cleaned_bikes(spark, root).where(F.col("bike_id").isNotNull())
    lf = b.select(F.explode(F.array(
        F.struct(F.lit("user_type").alias("dimension"), F.col("user_type").alias("value")),
        F.struct(F.lit("model").alias("dimension"), F.col("model").alias("value")))).alias("v")).select("v.*")
    c = lf.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("outflow"))
    return c.withColumn("pct", F.lit(100.0) * F.col("outflow") / F.sum("outflow").over(Window.partitionBy("dimension")))


RIDER_TYPE_OUTFLOW_SHARE_SQL = "WITH " + CLEAN_BIKES_CTE + """,
lf AS (SELECT 'user_type' AS dimension, user_type AS value FROM cb WHERE bike_id IS NOT NULL
       UNION ALL SELECT 'model', model FROM cb WHERE bike_id IS NOT NULL),
c AS (SELECT dimension, value, count(*) AS outflow FROM lf GROUP BY 1, 2)
SELECT dimension, value, outflow, 100.0 * outflow / sum(outflow) OVER (PARTITION BY dimension) AS pct FROM c
"""


def station_flow_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station inflow/outflow statistics, net totals and the imbalance ratio, ranked."""
    p = station_netflow_panel(spark, root)
    a = p.groupBy("station_id").agg(
        F.avg("inflow").alias("in_mean"), F.sum("inflow").alias("in_sum"), F.stddev_samp("inflow").alias("in_std"),
        F.avg("outflow").alias("out_mean"), F.sum("outflow").alias("out_sum"), F.stddev_samp("outflow").alias("out_std"),
        F.avg("net").alias("net_mean"), F.sum("net").alias("net_sum"))
    # Exact half-away-from-zero rounding of the integer ratio to 2 places.
    imb = F.when(F.col("out_sum") > 0,
                 F.floor((F.col("in_sum") * 200 + F.col("out_sum")) / (F.col("out_sum") * 2)) / 100.0)
    only = (F.col("out_sum") == 0) & (F.col("in_sum") > 0)
    a = a.withColumn("imbalance", imb).withColumn("inflow_only", only)
    rank = F.row_number().over(Window.orderBy(F.desc("inflow_only"), F.desc_nulls_last("imbalance"), "station_id"))
    return a.select("station_id", "in_mean", "in_sum", "in_std", "out_mean", "out_sum", "out_std", "net_mean",
                    "net_sum", "imbalance", "inflow_only", rank.cast("int").alias("rank"))


STATION_FLOW_SUMMARY_SQL = "WITH " + NETFLOW_CTE + """,
a AS (SELECT station_id, avg(inflow) in_mean, sum(inflow) in_sum, stddev_samp(inflow) in_std,
             avg(outflow) out_mean, sum(outflow) out_sum, stddev_samp(outflow) out_std, avg(net) net_mean, sum(net) net_sum
      FROM np GROUP BY 1),
b AS (SELECT *, CASE WHEN out_sum > 0 THEN floor((in_sum * 200 + out_sum) / (out_sum * 2)) / 100.0 END AS imbalance,
             (out_sum = 0 AND in_sum > 0) AS inflow_only FROM a)
SELECT station_id, in_mean, CAST(in_sum AS BIGINT) in_sum, in_std, out_mean, CAST(out_sum AS BIGINT) out_sum, out_std,
       net_mean, CAST(net_sum AS BIGINT) net_sum, imbalance, inflow_only,
       CAST(row_number() OVER (ORDER BY inflow_only DESC, imbalance DESC NULLS LAST, station_id) AS INTEGER) AS rank
FROM b
"""


def hourly_inflow_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, maximum and sample std of station inflow by hour of day, ranked by mean."""
    p = station_netflow_panel(spark, root)
    a = p.groupBy(F.hour("hour").alias("hour")).agg(
        F.avg("inflow").alias("mean_in"), F.max("inflow").alias("max_in"), F.stddev_samp("inflow").alias("std_in"))
    return a.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_in"), "hour")).cast("int"))


HOURLY_INFLOW_STATS_SQL = "WITH " + NETFLOW_CTE + """,
a AS (SELECT CAST(hour(hour) AS INTEGER) AS hour, avg(inflow) AS mean_in, max(inflow) AS max_in, stddev_samp(inflow) AS std_in
      FROM np GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_in DESC, hour) AS INTEGER) AS rank FROM a
"""


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Total and mean daily inflow, peak day, peak hour and busiest station."""
    p = station_netflow_panel(spark, root)

    def arg_max(key):
        g = p.groupBy(key.alias("k")).agg(F.sum("inflow").alias("v"))
        return g.agg(F.min_by("k", F.struct(-F.col("v"), F.col("k"))).alias("k")).first()["k"]

    tot = p.agg(F.sum("inflow").alias("t"), F.count_distinct(F.to_date("hour")).alias("d")).first()
    row = (int(tot["t"]), float(tot["t"]) / tot["d"], arg_max(F.to_date("hour")), int(arg_max(F.hour("hour"))),
           int(arg_max(F.col("station_id"))))
    return spark.createDataFrame([row], "total_in bigint, mean_daily_in double, peak_day date, peak_hour int, "
                                        "busiest_station int")


HEADLINE_METRICS_SQL = "WITH " + NETFLOW_CTE + """
SELECT CAST(sum(inflow) AS BIGINT) AS total_in, sum(inflow) / count(DISTINCT CAST(hour AS DATE)) AS mean_daily_in,
  (SELECT d FROM (SELECT CAST(hour AS DATE) d, sum(inflow) v FROM np GROUP BY 1) ORDER BY v DESC, d LIMIT 1) AS peak_day,
  (SELECT CAST(h AS INTEGER) FROM (SELECT hour(hour) h, sum(inflow) v FROM np GROUP BY 1) ORDER BY v DESC, h LIMIT 1) AS peak_hour,
  (SELECT s FROM (SELECT station_id s, sum(inflow) v FROM np GROUP BY 1) ORDER BY v DESC, s LIMIT 1) AS busiest_station
FROM np
"""


def weather_band_flows(spark: SparkSession, root: str) -> DataFrame:
    """Mean station inflow and outflow by temperature band and by wet versus dry hours."""
    p = station_netflow_panel(spark, root)
    t = F.col("temp")
    band = (F.when(t.isNull(), F.lit(None)).when(t <= 0, TEMP_BAND_LABELS[0]).when(t <= 10, TEMP_BAND_LABELS[1])
            .when(t <= 20, TEMP_BAND_LABELS[2]).when(t <= 30, TEMP_BAND_LABELS[3]).otherwise(TEMP_BAND_LABELS[4]))
    wet = F.when(F.col("prcp") > 0, "true").otherwise("false")
    lf = p.select(F.explode(F.array(
        F.struct(F.lit("temp_band").alias("grouping"), band.alias("group_value")),
        F.struct(F.lit("wet").alias("grouping"), wet.alias("group_value")))).alias("g"), "inflow", "outflow")
    return lf.select("g.*", "inflow", "outflow").groupBy("grouping", "group_value").agg(
        F.avg("inflow").alias("mean_in"), F.avg("outflow").alias("mean_out"), F.count(F.lit(1)).alias("rows"))


WEATHER_BAND_FLOWS_SQL = "WITH " + NETFLOW_CTE + """,
lf AS (SELECT 'temp_band' AS grouping, CASE WHEN temp IS NULL THEN NULL WHEN temp <= 0 THEN 'up to 0' WHEN temp <= 10 THEN 'over 0 to 10'
         WHEN temp <= 20 THEN 'over 10 to 20' WHEN temp <= 30 THEN 'over 20 to 30' ELSE 'over 30' END AS group_value, inflow, outflow FROM np
       UNION ALL SELECT 'wet', CASE WHEN prcp > 0 THEN 'true' ELSE 'false' END, inflow, outflow FROM np)
SELECT grouping, group_value, avg(inflow) AS mean_in, avg(outflow) AS mean_out, count(*) AS rows FROM lf GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- tracts

def station_tracts(stations: DataFrame, tracts: DataFrame) -> DataFrame:
    """station_id -> tract_id of the containing tract (smallest id on overlap, null outside)."""
    return assign_polygons(stations, "station_id", "lon", "lat", tract_rings(tracts), "tract_id", how="first")


def station_tract_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Census tract containing each bike station, boundary included."""
    return station_tracts(read_table(spark, root, "bike_stations"), read_table(spark, root, "census_tracts"))


PIP_SQL = """
rings AS (SELECT tract_id, boundary[1] AS ring FROM census_tracts),
edges AS (SELECT tract_id, ring[i].lon AS x1, ring[i].lat AS y1, ring[i + 1].lon AS x2, ring[i + 1].lat AS y2
          FROM (SELECT tract_id, ring, unnest(range(1, len(ring))) AS i FROM rings)),
hits AS (SELECT p.pid, e.tract_id FROM {points} p JOIN edges e ON true
         GROUP BY p.pid, e.tract_id
         HAVING sum(CASE WHEN ((y1 > p.py) <> (y2 > p.py)) AND p.px < (x2 - x1) * (p.py - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END) % 2 = 1
             OR bool_or((x2 - x1) * (p.py - y1) - (y2 - y1) * (p.px - x1) = 0
                        AND p.px BETWEEN least(x1, x2) AND greatest(x1, x2) AND p.py BETWEEN least(y1, y2) AND greatest(y1, y2)))
"""

STATION_TRACT_LOOKUP_SQL = "WITH pts AS (SELECT station_id AS pid, lon AS px, lat AS py FROM bike_stations),\n" + \
    PIP_SQL.format(points="pts") + """
SELECT s.station_id, min(h.tract_id) AS tract_id FROM bike_stations s LEFT JOIN hits h ON h.pid = s.station_id GROUP BY 1
"""


def tract_hour_demand_of(spark: SparkSession, root: str) -> DataFrame:
    panel = outflow_panel_of(spark, root)
    lookup = station_tract_lookup(spark, root).where(F.col("tract_id").isNotNull())
    return panel.join(lookup, "station_id").groupBy("tract_id", "hour").agg(
        F.sum("outflow").alias("outflow"), F.avg("ma_24").alias("ma_24"), F.max("temp").alias("temp"))


def tract_hour_demand(spark: SparkSession, root: str) -> DataFrame:
    """Station-hour outflow rolled up to census tract by hour."""
    return tract_hour_demand_of(spark, root)


def busiest_tracts(spark: SparkSession, root: str) -> DataFrame:
    """Tracts ranked by total and by mean hourly bike outflow."""
    t = tract_hour_demand_of(spark, root).groupBy("tract_id").agg(
        F.sum("outflow").cast("bigint").alias("total"), F.avg("outflow").alias("mean"))
    return t.select("tract_id", "total", "mean",
                    F.row_number().over(Window.orderBy(F.desc("total"), "tract_id")).cast("int").alias("rank_total"),
                    F.row_number().over(Window.orderBy(F.desc("mean"), "tract_id")).cast("int").alias("rank_mean"))
