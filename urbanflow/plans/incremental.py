"""Incremental jobs: the ride upsert and the three stream jobs.

Each registered job keeps its target or state under a fresh folder of the
shared work root and returns the final published table.  The stream jobs read
the stored table as an arrival stream; pointed at a landing folder instead,
the same functions keep their results current file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.session import run_dir
from urbanflow.sources.tables import read_table
from urbanflow.streaming import jobs
from urbanflow.streaming.upsert import upsert_by_day

from urbanflow.plans.rides import CURRENT_RIDES_CTE

UPSERT_COLUMNS = ["trip_id", "trip_start_timestamp", "fare", "trip_total", "received_at", "batch_file"]


def table_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """(folder, file pattern) that reads table ``name`` of ``root`` as a file stream."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory():
        return path, "*.parquet"
    return root.rstrip("/"), f"{name}.parquet"


def ride_trips_upsert(spark: SparkSession, root: str, days_per_commit: int = 31) -> DataFrame:
    """Ride batches (one per arrival day) merged into a target keyed by trip id."""
    store = upsert_by_day(spark, read_table(spark, root, "ride_trips"), run_dir(spark, "ride_trips_upsert"),
                          days_per_commit=days_per_commit)
    return store.read("target", read_table(spark, root, "ride_trips").schema).select(*UPSERT_COLUMNS)


RIDE_TRIPS_UPSERT_SQL = "WITH " + CURRENT_RIDES_CTE + "SELECT " + ", ".join(UPSERT_COLUMNS) + " FROM cur"


def ride_stream_area_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickup counts per community area from rides read in arrival order."""
    folder, pattern = table_source(spark, root, "ride_trips")
    base = run_dir(spark, "ride_stream_area_counts")
    return jobs.ride_area_counts_stream(spark, folder, pattern, f"{base}/store", f"{base}/checkpoint")


RIDE_STREAM_AREA_COUNTS_SQL = "WITH " + CURRENT_RIDES_CTE + """
SELECT pickup_community_area, date_trunc('hour', trip_start_timestamp) AS hour,
       count(*)::BIGINT AS rides, sum(fare) AS fare_sum
FROM cur GROUP BY ALL
"""


def bike_stream_station_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Departures per station and hour from bike trips read as a stream, repeats ignored."""
    folder, pattern = table_source(spark, root, "bike_trips")
    base = run_dir(spark, "bike_stream_station_hour_counts")
    return jobs.bike_station_hour_stream(spark, folder, pattern, f"{base}/store", f"{base}/checkpoint")


BIKE_STREAM_STATION_HOUR_COUNTS_SQL = """
SELECT start_station_id::INTEGER AS station_id, date_trunc('hour', start_time) AS hour,
       count(DISTINCT trip_id)::BIGINT AS departures,
       count(DISTINCT CASE WHEN lower(trim(user_type)) = 'casual member' THEN trip_id END)::BIGINT AS casual
FROM bike_trips GROUP BY ALL
"""


def fleet_stream_car_state(spark: SparkSession, root: str) -> DataFrame:
    """Each car's latest state and booking count from fleet payloads read as a stream."""
    folder, pattern = table_source(spark, root, "fleet_payloads")
    base = run_dir(spark, "fleet_stream_car_state")
    return jobs.fleet_car_state_stream(spark, folder, pattern, f"{base}/store", f"{base}/checkpoint")
