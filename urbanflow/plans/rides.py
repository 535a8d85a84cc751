"""Ride-hail jobs: ingest, flows, samples, quality and outlier reports.

Every job starts from the current version of each trip (the row with the
greatest ``received_at``) unless it says otherwise.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from urbanflow.functions.geo import wkt_point
from urbanflow.functions.text import nan_to_null
from urbanflow.functions.time import floor_hour, seconds_between, weekday0, year_month
from urbanflow.operators.ranking import number_rows, seeded_hash
from urbanflow.operators.stats import describe, long_form, outlier_scores, log_shift, skew_from
from urbanflow.operators.versions import current_versions
from urbanflow.sources.tables import persist_result, read_table

# DuckDB form of "current version per trip", shared by the reference SQL below.
CURRENT_RIDES_CTE = """
cur AS (SELECT * FROM ride_trips
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1)
"""

RIDE_MEASURES = ["fare", "trip_miles", "trip_seconds"]


def rides(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ride_trips")


def current_rides(spark: SparkSession, root: str) -> DataFrame:
    return current_versions(rides(spark, root))


# --------------------------------------------------------------------------- ingest

def invalid_reason() -> F.Column:
    """First failed rule of a current ride row, or null when the row is valid."""
    return (
    F.when(F.col("fare").isNull(), "fare_missing")
    .when(F.col("fare") < 0, "fare_negative")
    .when(F.col("trip_end_timestamp").isNull(), "end_missing")
    .when(F.col("trip_end_timestamp") < F.col("trip_start_timestamp"), "end_before_start")
    .when(F.col("trip_miles") > 500, "miles_over_500")
    )

CLEAN_RIDE_COLUMNS = ["trip_id", "trip_start_timestamp", "trip_end_timestamp", "trip_miles", "fare",
                      "trip_total", "pickup_community_area", "dropoff_community_area",
                      "pickup_census_tract", "pickup_lon", "pickup_lat", "duration_min", "received_at"]


def validate_rides(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current ride versions into (kept, quarantined with one reason).

    Accepts the raw feed or an already cleaned table, so that running the job
    on its own output returns it unchanged.
    """
    cur = current_versions(raw)
    if "pickup_centroid_location" in cur.columns:
        lon, lat = wkt_point("pickup_centroid_location")
        cur = cur.withColumn("pickup_lon", lon).withColumn("pickup_lat", lat)
    cur = cur.withColumn("duration_min",
                         seconds_between("trip_start_timestamp", "trip_end_timestamp") / F.lit(60.0))
    tagged = cur.withColumn("reason", invalid_reason())
    kept = tagged.where(F.col("reason").isNull()).select(*CLEAN_RIDE_COLUMNS)
    quarantined = tagged.where(F.col("reason").isNotNull())
    return kept, quarantined


def ride_trips_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned ride table and its quarantine; return the cleaned rows.

    Side outputs: quarantine table (one reason per invalid current row) and a
    one-row report of rows read, superseded, quarantined and kept.
    """
    raw = rides(spark, root)
    kept, quarantined = validate_rides(raw)
    kept_t = persist_result(kept, "rides_clean")
    q_t = persist_result(quarantined.select("trip_id", "reason", "received_at"), "rides_quarantine")
    read_n = raw.count()
    current_n = raw.select("trip_id").distinct().count()
    report = spark.createDataFrame(
        [(read_n, read_n - current_n, q_t.count(), kept_t.count())],
        "read bigint, superseded bigint, quarantined bigint, kept bigint")
    persist_result(report, "rides_ingest_report")
    return kept_t


RIDE_TRIPS_INGEST_SQL = "WITH " + CURRENT_RIDES_CTE + """
SELECT trip_id, trip_start_timestamp, trip_end_timestamp, trip_miles, fare, trip_total,
       pickup_community_area, dropoff_community_area, pickup_census_tract,
       TRY_CAST(regexp_extract(pickup_centroid_location, '^\\s*POINT\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)\\s*$', 1) AS DOUBLE) AS pickup_lon,
       TRY_CAST(regexp_extract(pickup_centroid_location, '^\\s*POINT\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)\\s*$', 2) AS DOUBLE) AS pickup_lat,
       date_diff('microsecond', trip_start_timestamp, trip_end_timestamp) / 1e6 / 60.0 AS duration_min,
       received_at
FROM cur
WHERE fare IS NOT NULL AND fare >= 0 AND trip_end_timestamp IS NOT NULL
  AND trip_end_timestamp >= trip_start_timestamp AND NOT (trip_miles > 500)
"""


# --------------------------------------------------------------------------- flows

def area_flows(cur: DataFrame) -> DataFrame:
    """Departures and arrivals per community area and hour in one aggregation.

    Each trip is expanded into a departure row and an arrival row, so a single
    shuffle replaces two aggregates and a full outer join.
    """
    sides = F.explode(F.array(
        F.struct(F.col("pickup_community_area").alias("community_area"),
                 floor_hour("trip_start_timestamp").alias("hour"),
                 F.lit(1).alias("d"), F.lit(0).alias("a")),
        F.struct(F.col("dropoff_community_area").alias("community_area"),
                 floor_hour("trip_end_timestamp").alias("hour"),
                 F.lit(0).alias("d"), F.lit(1).alias("a")),
    )).alias("s")
    rows = cur.select(sides).select("s.*").where(F.col("community_area").isNotNull() & F.col("hour").isNotNull())
    agg = rows.groupBy("community_area", "hour").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
    return agg.select(
        "community_area", "hour", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net"),
        F.when((F.col("departures") > 0) | (F.col("arrivals") > 0), "Active").otherwise("Not Active").alias("status"),
    )


def area_hour_flows(spark: SparkSession, root: str) -> DataFrame:
    """Ride departures and arrivals per community area and hour, with net flow."""
    return area_flows(current_rides(spark, root))


AREA_FLOWS_CTES = CURRENT_RIDES_CTE + """,
dep AS (SELECT pickup_community_area AS a, date_trunc('hour', trip_start_timestamp) AS h, count(*) AS n
        FROM cur WHERE pickup_community_area IS NOT NULL GROUP BY 1, 2),
arr AS (SELECT dropoff_community_area AS a, date_trunc('hour', trip_end_timestamp) AS h, count(*) AS n
        FROM cur WHERE dropoff_community_area IS NOT NULL AND trip_end_timestamp IS NOT NULL GROUP BY 1, 2),
flows AS (
SELECT CAST(coalesce(dep.a, arr.a) AS INTEGER) AS community_area, coalesce(dep.h, arr.h) AS hour,
       coalesce(dep.n, 0) AS departures, coalesce(arr.n, 0) AS arrivals,
       coalesce(arr.n, 0) - coalesce(dep.n, 0) AS net, 'Active' AS status
FROM dep FULL OUTER JOIN arr ON dep.a = arr.a AND dep.h = arr.h)
"""

AREA_HOUR_FLOWS_SQL = "WITH " + AREA_FLOWS_CTES + "SELECT * FROM flows"


def dense_area_departures(flows: DataFrame) -> DataFrame:
    """Departures zero-filled over every non-null area and every hour of the span.

    The span is the first to the last hour of the flow table.  Areas (a small,
    bounded set) each get the hour sequence by ``explode``; the flow table is
    joined on (area, hour).
    """
    bounds = flows.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    areas = flows.select("community_area").distinct()
    spine = areas.select(
        "community_area",
        F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return (spine.join(flows.select("community_area", "hour", "departures"), ["community_area", "hour"], "left")
            .select("community_area", "hour", F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures")))


DENSE_AREA_CTES = """,
bounds AS (SELECT min(hour) lo, max(hour) hi FROM flows),
areas AS (SELECT DISTINCT community_area FROM flows),
spine AS (SELECT a.community_area, unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS hour
          FROM areas a, bounds b),
dense AS (SELECT s.community_area, s.hour, coalesce(f.departures, 0) AS departures
          FROM spine s LEFT JOIN flows f USING (community_area, hour))
"""


def same_hour_rolling_median(spark: SparkSession, root: str) -> DataFrame:
    """Rolling medians of area departures among rows with the same hour of day.

    med_7 / med_30 include the current day; med_7_prior uses the 7 earlier days
    only, which is the form safe to use as a model feature.
    """
    dense = dense_area_departures(area_hour_flows(spark, root))
    w = Window.partitionBy("community_area", F.hour("hour")).orderBy("hour")
    med = lambda lo, hi: F.percentile(F.col("departures"), F.lit(0.5)).over(w.rowsBetween(lo, hi))
    return dense.select(
        "community_area", "hour", "departures",
        med(-6, 0).alias("med_7"), med(-29, 0).alias("med_30"), med(-7, -1).alias("med_7_prior"))


SAME_HOUR_ROLLING_MEDIAN_SQL = "WITH " + AREA_FLOWS_CTES + DENSE_AREA_CTES + """
SELECT community_area, hour, departures,
  quantile_cont(departures, 0.5) OVER (PARTITION BY community_area, hour(hour) ORDER BY hour ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS med_7,
  quantile_cont(departures, 0.5) OVER (PARTITION BY community_area, hour(hour) ORDER BY hour ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS med_30,
  quantile_cont(departures, 0.5) OVER (PARTITION BY community_area, hour(hour) ORDER BY hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS med_7_prior
FROM dense
"""


def grid_zone_trip_totals(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Trip counts and sums per drop-off grid zone (n x n over the data's box) and start hour."""
    cur = current_rides(spark, root).where(
        F.col("dropoff_centroid_latitude").isNotNull() & F.col("dropoff_centroid_longitude").isNotNull())
    b = cur.agg(F.min("dropoff_centroid_latitude").alias("la0"), F.max("dropoff_centroid_latitude").alias("la1"),
                F.min("dropoff_centroid_longitude").alias("lo0"), F.max("dropoff_centroid_longitude").alias("lo1")).first()

    def cell(c, lo, hi):
        span = hi - lo
        raw = F.floor((F.col(c) - F.lit(lo)) / F.lit(span) * F.lit(n)) if span else F.lit(0)
        return F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1))

    zone = (cell("dropoff_centroid_latitude", b["la0"], b["la1"]) * n
            + cell("dropoff_centroid_longitude", b["lo0"], b["lo1"]) + 1).cast("int")
    return (cur.select(zone.alias("zone"), floor_hour("trip_start_timestamp").alias("hour"),
                       "trip_miles", "fare", "trip_total")
            .groupBy("zone", "hour")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_miles").alias("miles"),
                 F.sum("fare").alias("fare"), F.sum("trip_total").alias("total")))


GRID_ZONE_TRIP_TOTALS_SQL = "WITH " + CURRENT_RIDES_CTE + """,
pts AS (SELECT * FROM cur WHERE dropoff_centroid_latitude IS NOT NULL AND dropoff_centroid_longitude IS NOT NULL),
b AS (SELECT min(dropoff_centroid_latitude) la0, max(dropoff_centroid_latitude) la1,
             min(dropoff_centroid_longitude) lo0, max(dropoff_centroid_longitude) lo1 FROM pts)
SELECT CAST(least(greatest(floor((dropoff_centroid_latitude - la0) / (la1 - la0) * 10), 0), 9) * 10
          + least(greatest(floor((dropoff_centroid_longitude - lo0) / (lo1 - lo0) * 10), 0), 9) + 1 AS INTEGER) AS zone,
       date_trunc('hour', trip_start_timestamp) AS hour, count(*) AS trips,
       sum(trip_miles) AS miles, sum(fare) AS fare, sum(trip_total) AS total
FROM pts, b GROUP BY 1, 2
"""


def daily_rides_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Rides per day for each batch file, within the month of its earliest pickup.

    Counts every delivered row.  The per-file window runs over the small
    (file, date) aggregate, not over trips.
    """
    per_day = (rides(spark, root)
               .groupBy("batch_file", F.to_date("trip_start_timestamp").alias("ride_date"))
               .agg(F.count(F.lit(1)).alias("rides")))
    w = Window.partitionBy("batch_file")
    tagged = (per_day.withColumn("first_date", F.min("ride_date").over(w))
              .withColumn("file_total", F.sum("rides").over(w)))
    return (tagged.where(F.trunc("ride_date", "month") == F.trunc("first_date", "month"))
            .select("batch_file", "ride_date", "rides", F.col("file_total").cast("bigint").alias("file_total")))


DAILY_RIDES_PER_FILE_SQL = """
WITH d AS (SELECT batch_file, CAST(trip_start_timestamp AS DATE) AS ride_date, count(*) AS rides
           FROM ride_trips GROUP BY 1, 2),
t AS (SELECT batch_file, min(ride_date) AS first_date, sum(rides) AS file_total FROM d GROUP BY 1)
SELECT d.batch_file, d.ride_date, d.rides, CAST(t.file_total AS BIGINT) AS file_total
FROM d JOIN t USING (batch_file)
WHERE date_trunc('month', d.ride_date) = date_trunc('month', t.first_date)
"""

BATCH_NAME = r"^tnp_trips_(\d{4})_(\d{2})_(\d{3})\.csv$"


def monthly_file_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Merge ride rows into one dataset per year-month named in their batch file.

    Writes the merged rows partitioned by year and month (range-partitioned so
    a large month is split over several tasks) and a list of skipped names.
    Returns one summary row per month.
    """
    raw = rides(spark, root)
    named = (raw.withColumn("year", F.nullif(F.regexp_extract("batch_file", BATCH_NAME, 1), F.lit("")).cast("int"))
             .withColumn("month", F.nullif(F.regexp_extract("batch_file", BATCH_NAME, 2), F.lit("")).cast("int")))
    good = named.where(F.col("year").isNotNull())
    skipped = named.where(F.col("year").isNull()).groupBy("batch_file").agg(F.count(F.lit(1)).alias("rows"))
    persist_result(skipped, "compaction_skipped_names")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = persist_result(good.repartitionByRange(parts, "year", "month", "trip_id"), "rides_by_month",
                            partition_by=["year", "month"])
    return merged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("batch_file").alias("files"),
        F.min("trip_start_timestamp").alias("first_start"), F.max("trip_start_timestamp").alias("last_start"))


MONTHLY_FILE_COMPACTION_SQL = """
SELECT CAST(regexp_extract(batch_file, '^tnp_trips_(\\d{4})_(\\d{2})_(\\d{3})\\.csv$', 1) AS INTEGER) AS year,
       CAST(regexp_extract(batch_file, '^tnp_trips_(\\d{4})_(\\d{2})_(\\d{3})\\.csv$', 2) AS INTEGER) AS month,
       count(*) AS rows, count(DISTINCT batch_file) AS files,
       min(trip_start_timestamp) AS first_start, max(trip_start_timestamp) AS last_start
FROM ride_trips WHERE regexp_matches(batch_file, '^tnp_trips_(\\d{4})_(\\d{2})_(\\d{3})\\.csv$')
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- reports

def top_area_rides(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """All current rides picked up in the n community areas with the most pickups."""
    cur = current_rides(spark, root)
    counts = cur.where(F.col("pickup_community_area").isNotNull()).groupBy("pickup_community_area").count()
    ranked = counts.withColumn("area_rank", F.row_number().over(
        Window.orderBy(F.desc("count"), F.asc("pickup_community_area")))).where(F.col("area_rank") <= n)
    return cur.join(F.broadcast(ranked.select("pickup_community_area", F.col("area_rank").cast("int"))),
                    "pickup_community_area").select(
        "trip_id", "pickup_community_area", "area_rank", "trip_start_timestamp", "fare")


TOP_AREA_RIDES_SQL = "WITH " + CURRENT_RIDES_CTE + """,
r AS (SELECT pickup_community_area, CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_community_area) AS INTEGER) AS area_rank
      FROM cur WHERE pickup_community_area IS NOT NULL GROUP BY 1)
SELECT trip_id, pickup_community_area, area_rank, trip_start_timestamp, fare
FROM cur JOIN r USING (pickup_community_area) WHERE area_rank <= 5
"""


def zero_negative_fares(spark: SparkSession, root: str) -> DataFrame:
    """Rides with a zero or negative fare and their other charges."""
    return current_rides(spark, root).where(F.col("fare") <= 0).select(
        "trip_id", "fare", "tip", "additional_charges", "trip_total")


ZERO_NEGATIVE_FARES_SQL = "WITH " + CURRENT_RIDES_CTE + """
SELECT trip_id, fare, tip, additional_charges, trip_total FROM cur WHERE fare <= 0
"""

INTEGER_COLUMNS = ["trip_seconds", "pickup_community_area", "dropoff_community_area", "trips_pooled"]


def integer_downcast_plan(spark: SparkSession, root: str) -> DataFrame:
    """Smallest integer type whose limits strictly enclose each integer column's range."""
    raw = rides(spark, root)
    aggs = []
    for c in INTEGER_COLUMNS:
        aggs += [F.min(c).cast("bigint").alias(f"{c}__min"), F.max(c).cast("bigint").alias(f"{c}__max")]
    one = raw.agg(*aggs)
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in INTEGER_COLUMNS])).alias("r")).select("r.*")

    def fits(lo, hi):
        return (F.col("min") > lo) & (F.col("max") < hi)

    kind = (F.when(F.col("min").isNull(), "tinyint")
            .when(fits(-128, 127), "tinyint").when(fits(-32768, 32767), "smallint")
            .when(fits(-2147483648, 2147483647), "int").otherwise("bigint"))
    return stacked.withColumn("type", kind)


INTEGER_DOWNCAST_PLAN_SQL = """
WITH m AS (
  SELECT 'trip_seconds' AS column_name, min(trip_seconds)::BIGINT AS min, max(trip_seconds)::BIGINT AS max FROM ride_trips
  UNION ALL SELECT 'pickup_community_area', min(pickup_community_area), max(pickup_community_area) FROM ride_trips
  UNION ALL SELECT 'dropoff_community_area', min(dropoff_community_area), max(dropoff_community_area) FROM ride_trips
  UNION ALL SELECT 'trips_pooled', min(trips_pooled), max(trips_pooled) FROM ride_trips)
SELECT column_name, min, max,
  CASE WHEN min IS NULL THEN 'tinyint'
       WHEN min > -128 AND max < 127 THEN 'tinyint'
       WHEN min > -32768 AND max < 32767 THEN 'smallint'
       WHEN min > -2147483648 AND max < 2147483647 THEN 'int' ELSE 'bigint' END AS type
FROM m
"""


def trip_id_renumbering(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Dense numbers 1..n for the distinct text trip ids; the mapping is written."""
    ids = rides(spark, root).select("trip_id").distinct().withColumn("_h", seeded_hash(seed, "trip_id"))
    numbered = number_rows(ids, ["_h", "trip_id"], out="trip_no").select("trip_id", "trip_no")
    return persist_result(numbered, "trip_id_map")


def uniform_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly floor(n * fraction) current rides, each equally likely, fixed by the seed.

    Rows are ordered by a seeded hash of the trip id and the first k taken;
    the numbering is the bucketed global one, so no task holds all rows.
    """
    cur = current_rides(spark, root).withColumn("_h", seeded_hash(seed, "trip_id"))
    n = cur.count()
    k = int(Decimal(n) * Decimal(str(fraction)))
    ranked = number_rows(cur, ["_h", "trip_id"], out="_rank")
    return ranked.where(F.col("_rank") <= k).select("trip_id", "trip_start_timestamp", "fare")


#: Bits of a draw that tell its range; more only narrow down what is read twice.
RANGE_BITS = 10


def stratum_sizes(cur: DataFrame, strata: F.Column, seed: int) -> DataFrame:
    """Number of rides ``_n`` per ``_stratum`` and ``_range`` of their seeded draws; written, as it is read again."""
    draws = cur.select(strata.alias("_stratum"), F.shiftright(seeded_hash(seed, "trip_id"), 64 - RANGE_BITS).alias("_range"))
    return persist_result(draws.groupBy("_stratum", "_range").agg(F.count(F.lit(1)).alias("_n")), "stratum_sizes")


def stratified_sample(cur: DataFrame, strata: F.Column, fraction: float, seed: int, sizes: DataFrame | None = None) -> DataFrame:
    """Exactly round-half-even(n_stratum * fraction) rows per stratum, seeded.

    A stratum gives its rides with the lowest draws.  ``sizes`` tell up to which range
    these lie; a draw depends on the trip id alone, so all versions of other trips are
    left out at the scan.
    """
    sizes = stratum_sizes(cur, strata, seed) if sizes is None else sizes
    frac = F.lit(str(fraction)).cast("decimal(20,10)")
    quota = sizes.groupBy("_stratum").agg(F.sum("_n").alias("_n")).select(
        "_stratum", F.bround(F.col("_n").cast("decimal(30,0)") * frac, 0).cast("bigint").alias("_k"))
    up_to = F.sum("_n").over(Window.partitionBy("_stratum").orderBy("_range"))
    last = (sizes.withColumn("_lower", up_to - F.col("_n")).join(F.broadcast(quota), "_stratum")
            .where(F.col("_lower") < F.col("_k")).agg(F.max("_range")).first()[0])
    t = cur.withColumn("_stratum", strata).withColumn("_h", seeded_hash(seed, "trip_id"))
    low = t.where(F.shiftright("_h", 64 - RANGE_BITS) <= F.lit(last))
    ranked = number_rows(low, ["_h", "trip_id"], out="_rank", strata=["_stratum"])
    return ranked.join(F.broadcast(quota), "_stratum").where(F.col("_rank") <= F.col("_k")).drop("_h", "_rank", "_k")


def monthly_stratified_sample(spark: SparkSession, root: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Same fraction from every calendar month with exact counts; report per month."""
    cur, month = current_rides(spark, root), year_month("trip_start_timestamp")
    sizes = stratum_sizes(cur, month, seed)
    sample = persist_result(stratified_sample(cur, month, fraction, seed, sizes).withColumnRenamed("_stratum", "month"), "rides_monthly_sample")
    pop = sizes.groupBy(F.col("_stratum").alias("month")).agg(F.sum("_n").alias("population"))
    got = sample.groupBy("month").agg(F.count(F.lit(1)).alias("sample_rows"))
    return (pop.join(got, "month", "left")
            .select("month", "population", F.coalesce("sample_rows", F.lit(0)).cast("bigint").alias("sample_rows"))
            .withColumn("ratio", F.col("sample_rows") / F.col("population")))


MONTHLY_STRATIFIED_SAMPLE_SQL = "WITH " + CURRENT_RIDES_CTE + """
SELECT strftime(trip_start_timestamp, '%Y-%m') AS month, count(*) AS population,
       CAST(round_even(count(*) * 0.05, 0) AS BIGINT) AS sample_rows,
       round_even(count(*) * 0.05, 0) / count(*) AS ratio
FROM cur GROUP BY 1
"""


def zscore_trim(spark: SparkSession, root: str, z: float = 3.0) -> DataFrame:
    """Rides whose trip distance is within z population std of the mean (raw scale).

    Rows with abs(z) above the limit are written as a report.
    """
    cur = current_rides(spark, root).where(F.col("trip_miles").isNotNull())
    s = cur.agg(F.avg("trip_miles").alias("m"), F.stddev_pop("trip_miles").alias("sd")).first()
    scored = cur.select("trip_id", "trip_miles",
                        F.try_divide(F.col("trip_miles") - F.lit(s["m"]), F.lit(s["sd"])).alias("z"))
    persist_result(scored.where(F.abs("z") > z), "zscore_trim_report")
    return scored.where(F.abs("z") < z)


ZSCORE_TRIM_SQL = "WITH " + CURRENT_RIDES_CTE + """,
p AS (SELECT * FROM cur WHERE trip_miles IS NOT NULL),
s AS (SELECT avg(trip_miles) m, stddev_pop(trip_miles) sd FROM p),
z AS (SELECT trip_id, trip_miles, (trip_miles - m) / sd AS z FROM p, s)
SELECT * FROM z WHERE abs(z) < 3
"""


def ride_outlier_scores(cur: DataFrame, measures: list[str] = RIDE_MEASURES, z: float = 3.0,
                        k: float = 1.5) -> DataFrame:
    lf = long_form(cur, ["trip_id"], measures)
    return outlier_scores(lf, z=z, k=k).select(
        "trip_id", "measure", "value", "zscore", "z_flag", "iqr_flag", "confidence")


def fare_outlier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-space z-score, IQR fences and confidence for fare, distance and duration."""
    return ride_outlier_scores(current_rides(spark, root))


OUTLIER_SCORES_SQL = """
st AS (SELECT measure, min(value) AS mn FROM lf GROUP BY 1),
y AS (SELECT lf.*, ln(1 + value + CASE WHEN mn <= 0 THEN abs(mn) + 1 ELSE 0 END) AS y FROM lf JOIN st USING (measure)),
q AS (SELECT measure, avg(y) AS mu, stddev_pop(y) AS sd, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3
      FROM y GROUP BY 1),
sc AS (SELECT y.*, (y.y - mu) / nullif(sd, 0) AS zs, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
       FROM y JOIN q USING (measure)),
scored AS (
SELECT {ids}, measure, value,
  CASE WHEN y IS NOT NULL THEN zs END AS zscore,
  CASE WHEN y IS NOT NULL THEN abs(zs) > 3 END AS z_flag,
  CASE WHEN y IS NOT NULL THEN (y < lo OR y > hi) END AS iqr_flag,
  CASE WHEN y IS NOT NULL THEN (least(abs(zs) / 3, 1) +
       CASE WHEN iqr = 0 THEN CASE WHEN y < lo OR y > hi THEN 1.0 ELSE 0.0 END
            ELSE least((CASE WHEN y < lo THEN lo - y WHEN y > hi THEN y - hi ELSE 0 END) / iqr, 1) END) / 2 END AS confidence
FROM sc)
"""

FARE_OUTLIER_SCORES_SQL = "WITH " + CURRENT_RIDES_CTE + """,
lf AS (SELECT trip_id, 'fare' AS measure, CAST(fare AS DOUBLE) AS value FROM cur
       UNION ALL SELECT trip_id, 'trip_miles', CAST(trip_miles AS DOUBLE) FROM cur
       UNION ALL SELECT trip_id, 'trip_seconds', CAST(trip_seconds AS DOUBLE) FROM cur),
""" + OUTLIER_SCORES_SQL.format(ids="trip_id") + "SELECT * FROM scored"


def flagged_fare_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rides flagged on any scored measure; the per-measure counts are written aside."""
    flagged = fare_outlier_scores(spark, root).where(F.col("z_flag") | F.col("iqr_flag")).select(
        "trip_id", "measure", "value", "zscore", "confidence")
    out = persist_result(flagged, "flagged_fare_outliers")
    persist_result(out.groupBy("measure").agg(F.count(F.lit(1)).alias("flagged_outlier_count")),
                   "flagged_outlier_counts")
    return out


FLAGGED_FARE_OUTLIERS_SQL = FARE_OUTLIER_SCORES_SQL.replace(
    "SELECT * FROM scored", "SELECT trip_id, measure, value, zscore, confidence FROM scored WHERE z_flag OR iqr_flag")


def area_hour_demand_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Outlier scores of hourly area departures with statistics over all areas together."""
    flows = area_hour_flows(spark, root).where(F.col("community_area").isNotNull())
    lf = flows.select("community_area", "hour", "departures", F.lit("departures").alias("measure"),
                      F.col("departures").cast("double").alias("value"))
    return outlier_scores(lf).select("community_area", "hour", "departures", "zscore", "z_flag",
                                     "iqr_flag", "confidence")


AREA_HOUR_DEMAND_ANOMALIES_SQL = "WITH " + AREA_FLOWS_CTES + """,
lf AS (SELECT community_area, hour, departures, 'departures' AS measure, CAST(departures AS DOUBLE) AS value FROM flows),
""" + OUTLIER_SCORES_SQL.format(ids="community_area, hour, departures") + """
SELECT community_area, hour, departures, zscore, z_flag, iqr_flag, confidence FROM scored
"""

SKEW_MEASURES = ["fare", "trip_miles", "trip_seconds", "tip", "trip_total"]


def skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Bias-adjusted skewness of ride measures before and after ln(1 + x + s)."""
    lf = long_form(current_rides(spark, root), ["trip_id"], SKEW_MEASURES).where(F.col("value").isNotNull())
    mins = lf.groupBy("measure").agg(F.min("value").alias("_min"))
    y = lf.join(F.broadcast(mins), "measure").withColumn("_y", log_shift(F.col("value"), F.col("_min")))
    agg = y.groupBy("measure").agg(
        F.count("value").alias("n"),
        F.stddev_pop("value").alias("_sd"), F.skewness("value").alias("_g"),
        F.stddev_pop("_y").alias("_sdy"), F.skewness("_y").alias("_gy"))
    n = F.col("n").cast("double")
    return agg.select("measure", "n", skew_from(n, F.col("_sd"), F.col("_g")).alias("skew_raw"),
                      skew_from(n, F.col("_sdy"), F.col("_gy")).alias("skew_log"))


SKEW_REPORT_SQL = "WITH " + CURRENT_RIDES_CTE + """,
lf AS (SELECT 'fare' AS measure, CAST(fare AS DOUBLE) AS x FROM cur UNION ALL SELECT 'trip_miles', trip_miles FROM cur
       UNION ALL SELECT 'trip_seconds', trip_seconds FROM cur UNION ALL SELECT 'tip', tip FROM cur
       UNION ALL SELECT 'trip_total', trip_total FROM cur),
v AS (SELECT * FROM lf WHERE x IS NOT NULL),
mn AS (SELECT measure, min(x) AS mn FROM v GROUP BY 1),
y AS (SELECT v.measure, x, ln(1 + x + CASE WHEN mn <= 0 THEN abs(mn) + 1 ELSE 0 END) AS y FROM v JOIN mn USING (measure)),
mu AS (SELECT measure, avg(x) AS mx, avg(y) AS my, count(*) AS n FROM y GROUP BY 1),
mom AS (SELECT measure, n, avg(power(x - mx, 2)) AS m2, avg(power(x - mx, 3)) AS m3,
               avg(power(y - my, 2)) AS m2y, avg(power(y - my, 3)) AS m3y
        FROM y JOIN mu USING (measure) GROUP BY measure, n)
SELECT measure, n,
  CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS skew_raw,
  CASE WHEN n >= 3 AND m2y > 0 THEN m3y / power(m2y, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS skew_log
FROM mom
"""

CORR_MEASURES = ["trip_seconds", "trip_miles", "fare", "tip", "additional_charges", "trip_total", "trips_pooled"]


def measure_correlations(spark: SparkSession, root: str, min_abs: float = 0.3) -> DataFrame:
    """Pearson r for every ordered pair of ride measures over pairwise complete rows.

    One aggregation computes co-moments for all pairs; ranking is against fare.
    """
    cur = current_rides(spark, root).select(*[F.col(c).cast("double").alias(c) for c in CORR_MEASURES])
    aggs = []
    for i, x in enumerate(CORR_MEASURES):
        for y in CORR_MEASURES[i:]:
            aggs += [F.regr_count(F.col(y), F.col(x)).alias(f"{x}|{y}|n"),
                     F.regr_sxy(F.col(y), F.col(x)).alias(f"{x}|{y}|sxy"),
                     F.regr_sxx(F.col(y), F.col(x)).alias(f"{x}|{y}|sxx"),
                     F.regr_syy(F.col(y), F.col(x)).alias(f"{x}|{y}|syy")]
    one = cur.agg(*aggs)
    orders = [(x, y, f"{x}|{y}") for i, x in enumerate(CORR_MEASURES) for y in CORR_MEASURES[i:]]
    orders += [(y, x, name) for x, y, name in orders if x != y]
    pairs = one.select(F.explode(F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"`{name}|n`").alias("n"), F.col(f"`{name}|sxy`").alias("sxy"),
                 F.col(f"`{name}|sxx`").alias("sxx"), F.col(f"`{name}|syy`").alias("syy"))
        for x, y, name in orders])).alias("p")).select("p.*")
    r = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    scored = pairs.select("x", "y", r.alias("r"), F.col("n").cast("bigint").alias("n"))
    is_fare = (F.col("y") == "fare") & (F.col("x") != "fare")
    rk = F.rank().over(Window.partitionBy(is_fare).orderBy(F.abs("r").desc_nulls_last()))
    return scored.select("x", "y", "r", "n", (F.abs("r") >= min_abs).alias("strong"),
                         F.when(is_fare, rk).cast("int").alias("rank_vs_fare"))


def _corr_sql() -> str:
    parts = []
    for x in CORR_MEASURES:
        for y in CORR_MEASURES:
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, regr_count({y}, {x}) AS n, regr_sxy({y}, {x}) AS sxy, "
                         f"regr_sxx({y}, {x}) AS sxx, regr_syy({y}, {x}) AS syy FROM cur")
    return ("WITH " + CURRENT_RIDES_CTE + ", p AS (" + "\nUNION ALL ".join(parts) + """),
s AS (SELECT x, y, CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r, CAST(n AS BIGINT) AS n FROM p)
SELECT x, y, r, n, abs(r) >= 0.3 AS strong,
  CASE WHEN y = 'fare' AND x <> 'fare' THEN CAST(rank() OVER (PARTITION BY (y = 'fare' AND x <> 'fare')
       ORDER BY abs(r) DESC NULLS LAST) AS INTEGER) END AS rank_vs_fare
FROM s""")


MEASURE_CORRELATIONS_SQL = _corr_sql()

DESCRIBE_RIDE_MEASURES = ["fare", "trip_miles", "trip_seconds", "tip", "trip_total"]


def describe_measures(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, extremes and quartiles of ride and bike trip measures."""
    r = describe(current_rides(spark, root), DESCRIBE_RIDE_MEASURES).withColumn("table_name", F.lit("ride_trips"))
    b = describe(read_table(spark, root, "bike_trips").distinct(), ["trip_duration_s"]).withColumn(
        "table_name", F.lit("bike_trips"))
    cols = ["table_name", "measure", "count", "mean", "std", "min", "q1", "median", "q3", "max"]
    return r.select(*cols).unionByName(b.select(*cols))


def _describe_sql() -> str:
    def one(table, m):
        return (f"SELECT '{table}' AS table_name, '{m}' AS measure, count({m}) AS count, avg({m}) AS mean, "
                f"CASE WHEN count({m}) >= 2 THEN stddev_samp({m}) END AS std, CAST(min({m}) AS DOUBLE) AS min, "
                f"quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median, quantile_cont({m}, 0.75) AS q3, "
                f"CAST(max({m}) AS DOUBLE) AS max FROM {'cur' if table == 'ride_trips' else 'bt'}")
    body = "\nUNION ALL ".join([one("ride_trips", m) for m in DESCRIBE_RIDE_MEASURES] + [one("bike_trips", "trip_duration_s")])
    return "WITH " + CURRENT_RIDES_CTE + ", bt AS (SELECT DISTINCT * FROM bike_trips)\n" + body


DESCRIBE_MEASURES_SQL = _describe_sql()


def distinct_values(df: DataFrame) -> DataFrame:
    """``column_name`` and number of ``distinct_values`` of every column with a value; nulls do not count.

    Values of all columns are aggregated as (column, text), so a task holds no
    row as wide as the table for each of them.
    """
    def text(c: str, kind: str) -> F.Column:
        value = F.col(c) + F.lit(0.0).cast(kind) if kind in ("double", "float") else F.col(c)  # -0.0 equals 0.0
        return value.cast("string")

    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), text(c, kind).alias("value")) for i, (c, kind) in enumerate(df.dtypes)])).alias("v"))
    counts = values.select("v.*").where("value is not null").distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = F.array(*[F.lit(c) for c in df.columns])
    return counts.select(F.element_at(names, F.col("column") + 1).alias("column_name"), "distinct_values")


def ride_data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the raw ride table: nulls (NaN included), their share and distinct values.

    Table-wide figures (time range, repeated ids, exact repeated rows) repeat
    on every row.
    """
    raw = rides(spark, root)
    types = dict(raw.dtypes)
    clean = raw.select(*[nan_to_null(c).alias(c) if types[c] in ("double", "float") else F.col(c)
                         for c in raw.columns])
    aggs = [F.count(F.lit(1)).alias("__rows"),
            F.min("trip_start_timestamp").alias("__first"), F.max("trip_start_timestamp").alias("__last")]
    for c in raw.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
    one = clean.agg(*aggs)
    distinct = distinct_values(clean)
    repeated = raw.groupBy("trip_id").count().where(F.col("count") > 1).count()
    exact = raw.count() - raw.distinct().count()
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("rows"),
                 F.col(f"{c}__nulls").alias("nulls"),
                 F.col("__first").alias("first_start"), F.col("__last").alias("last_start"))
        for c in raw.columns])).alias("r")).select("r.*").join(F.broadcast(distinct), "column_name", "left")
    return rows.select(
        "column_name", "rows", "nulls", (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("null_pct"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "first_start", "last_start",
        F.lit(repeated).cast("bigint").alias("repeated_keys"), F.lit(exact).cast("bigint").alias("exact_repeats"))


def _profile_sql(columns: list[tuple[str, str]]) -> str:
    parts = []
    for c, t in columns:
        v = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if t == "DOUBLE" else c
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({v}) AS nulls, "
                     f"100.0 * (count(*) - count({v})) / count(*) AS null_pct, count(DISTINCT {v}) AS distinct_values FROM ride_trips")
    return ("WITH p AS (" + "\nUNION ALL ".join(parts) + """),
t AS (SELECT min(trip_start_timestamp) AS first_start, max(trip_start_timestamp) AS last_start FROM ride_trips),
k AS (SELECT count(*) AS repeated_keys FROM (SELECT trip_id FROM ride_trips GROUP BY 1 HAVING count(*) > 1)),
e AS (SELECT (SELECT count(*) FROM ride_trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ride_trips)) AS exact_repeats)
SELECT p.*, first_start, last_start, repeated_keys, exact_repeats FROM p, t, k, e""")


RIDE_COLUMN_TYPES = [("trip_id", "VARCHAR"), ("trip_start_timestamp", "TIMESTAMP"), ("trip_end_timestamp", "TIMESTAMP"),
                     ("trip_seconds", "INTEGER"), ("trip_miles", "DOUBLE"), ("pickup_census_tract", "VARCHAR"),
                     ("dropoff_census_tract", "VARCHAR"), ("pickup_community_area", "INTEGER"),
                     ("dropoff_community_area", "INTEGER"), ("fare", "DOUBLE"), ("tip", "DOUBLE"),
                     ("additional_charges", "DOUBLE"), ("trip_total", "DOUBLE"), ("shared_trip_authorized", "BOOLEAN"),
                     ("shared_trip_match", "BOOLEAN"), ("trips_pooled", "INTEGER"),
                     ("pickup_centroid_latitude", "DOUBLE"), ("pickup_centroid_longitude", "DOUBLE"),
                     ("pickup_centroid_location", "VARCHAR"), ("dropoff_centroid_latitude", "DOUBLE"),
                     ("dropoff_centroid_longitude", "DOUBLE"), ("dropoff_centroid_location", "VARCHAR"),
                     ("batch_file", "VARCHAR"), ("received_at", "TIMESTAMP")]
RIDE_DATA_PROFILE_SQL = _profile_sql(RIDE_COLUMN_TYPES)


def trip_length_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of trip miles; every bin present, the maximum in the last."""
    cur = current_rides(spark, root).where(F.col("trip_miles").isNotNull())
    b = cur.agg(F.min("trip_miles").alias("lo"), F.max("trip_miles").alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    width = (hi - lo) / bins if lo is not None else 0.0
    if width:
        idx = F.least(F.floor((F.col("trip_miles") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    else:
        idx = F.lit(0)
    counts = cur.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


TRIP_LENGTH_HISTOGRAM_SQL = "WITH " + CURRENT_RIDES_CTE + """,
v AS (SELECT trip_miles AS x FROM cur WHERE trip_miles IS NOT NULL),
b AS (SELECT min(x) AS lo, (max(x) - min(x)) / 20 AS w FROM v),
c AS (SELECT CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), 19) END AS INTEGER) AS bin, count(*) AS n
      FROM v, b GROUP BY 1),
s AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20))
SELECT s.bin, lo + s.bin * w AS lo, lo + s.bin * w + w AS hi, CAST(coalesce(n, 0) AS BIGINT) AS count
FROM s CROSS JOIN b LEFT JOIN c ON s.bin = c.bin
"""


def filter_share_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Calendar shares (year, month, weekday, hour) of all rows against validated rows."""
    before = rides(spark, root).select("trip_start_timestamp", F.lit(1).alias("b"), F.lit(0).alias("a"))
    kept, _ = validate_rides(rides(spark, root))
    after = kept.select("trip_start_timestamp", F.lit(0).alias("b"), F.lit(1).alias("a"))
    both = before.unionByName(after)
    ts = F.col("trip_start_timestamp")
    parts = F.explode(F.array(
        F.struct(F.lit("year").alias("part"), F.year(ts).alias("value")),
        F.struct(F.lit("month").alias("part"), F.month(ts).alias("value")),
        F.struct(F.lit("weekday").alias("part"), weekday0(ts).alias("value")),
        F.struct(F.lit("hour").alias("part"), F.hour(ts).alias("value")))).alias("p")
    counts = both.select(parts, "b", "a").select("p.*", "b", "a").groupBy("part", "value").agg(
        F.sum("b").alias("nb"), F.sum("a").alias("na"))
    w = Window.partitionBy("part")
    sb = F.lit(100.0) * F.col("nb") / F.sum("nb").over(w)
    sa = F.lit(100.0) * F.col("na") / F.sum("na").over(w)
    return (counts.select("part", F.col("value").cast("int").alias("value"),
                          sb.alias("share_before"), sa.alias("share_after"))
            .withColumn("diff", F.col("share_after") - F.col("share_before")))


FILTER_SHARE_COMPARISON_SQL = "WITH " + CURRENT_RIDES_CTE + """,
kept AS (SELECT trip_start_timestamp FROM cur
         WHERE fare IS NOT NULL AND fare >= 0 AND trip_end_timestamp IS NOT NULL
           AND trip_end_timestamp >= trip_start_timestamp AND NOT (trip_miles > 500)),
un AS (SELECT trip_start_timestamp AS ts, 1 AS b, 0 AS a FROM ride_trips UNION ALL SELECT trip_start_timestamp, 0, 1 FROM kept),
p AS (SELECT 'year' AS part, year(ts) AS value, b, a FROM un UNION ALL SELECT 'month', month(ts), b, a FROM un
      UNION ALL SELECT 'weekday', isodow(ts) - 1, b, a FROM un UNION ALL SELECT 'hour', hour(ts), b, a FROM un),
c AS (SELECT part, value, sum(b) AS nb, sum(a) AS na FROM p GROUP BY 1, 2)
SELECT part, CAST(value AS INTEGER) AS value, 100.0 * nb / sum(nb) OVER (PARTITION BY part) AS share_before,
       100.0 * na / sum(na) OVER (PARTITION BY part) AS share_after,
       100.0 * na / sum(na) OVER (PARTITION BY part) - 100.0 * nb / sum(nb) OVER (PARTITION BY part) AS diff
FROM c
"""


def fare_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Fill fare with its mean, trip_seconds with its median (half up) and area with its mode."""
    cur = current_rides(spark, root)
    s = cur.agg(F.avg("fare").alias("fare"),
                F.percentile("trip_seconds", F.lit(0.5)).alias("secs"),
                F.mode("pickup_community_area", True).alias("area")).first()
    med = None if s["secs"] is None else int(Decimal(str(s["secs"])).quantize(Decimal(1), ROUND_HALF_UP))
    imputed = (F.col("fare").isNull() | F.col("trip_seconds").isNull() | F.col("pickup_community_area").isNull())
    return cur.select(
        "trip_id",
        F.coalesce("fare", F.lit(s["fare"]).cast("double")).alias("fare"),
        F.coalesce("trip_seconds", F.lit(med).cast("int")).alias("trip_seconds"),
        F.coalesce("pickup_community_area", F.lit(s["area"]).cast("int")).alias("pickup_community_area"),
        imputed.alias("imputed"))


FARE_IMPUTATION_SQL = "WITH " + CURRENT_RIDES_CTE + """,
s AS (SELECT avg(fare) AS f, CAST(floor(quantile_cont(trip_seconds, 0.5) + 0.5) AS INTEGER) AS t,
      (SELECT pickup_community_area FROM cur WHERE pickup_community_area IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS a FROM cur)
SELECT trip_id, coalesce(fare, f) AS fare, CAST(coalesce(trip_seconds, t) AS INTEGER) AS trip_seconds,
       CAST(coalesce(pickup_community_area, a) AS INTEGER) AS pickup_community_area,
       (fare IS NULL OR trip_seconds IS NULL OR pickup_community_area IS NULL) AS imputed
FROM cur, s
"""


def area_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Rides with typical and slow travel times between community areas per hour of day."""
    timed = current_rides(spark, root).where(
        F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull() & (F.col("trip_seconds") > 0))
    return timed.groupBy(
        F.col("pickup_community_area").cast("int").alias("pickup_area"), F.col("dropoff_community_area").cast("int").alias("dropoff_area"),
        F.hour("trip_start_timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("rides"), F.percentile("trip_seconds", F.lit(0.5)).alias("median_s"),
        F.percentile("trip_seconds", F.lit(0.9)).alias("p90_s"), F.percentile("trip_miles", F.lit(0.5)).alias("median_miles"))


AREA_TRAVEL_TIMES_SQL = "WITH " + CURRENT_RIDES_CTE + """
SELECT pickup_community_area::INTEGER AS pickup_area, dropoff_community_area::INTEGER AS dropoff_area,
       hour(trip_start_timestamp)::INTEGER AS hour_of_day, count(*) AS rides, quantile_cont(trip_seconds, 0.5) AS median_s,
       quantile_cont(trip_seconds, 0.9) AS p90_s, quantile_cont(trip_miles, 0.5) AS median_miles
FROM cur WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL AND trip_seconds > 0 GROUP BY 1, 2, 3
"""
