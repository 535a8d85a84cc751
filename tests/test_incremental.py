"""Upsert and stream jobs: equal to the batch answer, across stops and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import Window

from tests import oracle
from urbanflow.plans import incremental as inc
from urbanflow.sources.tables import read_table
from urbanflow.streaming import jobs
from urbanflow.streaming.upsert import upsert_by_day


def _arrival_files(spark, root, table, order, parts):
    """Split a stored table into ``parts`` files by arrival order, named in that order."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    df = read_table(spark, root, table)
    bucket = F.ntile(parts).over(Window.orderBy(order))
    rows = df.withColumn("_part", bucket).collect()
    names = df.columns
    for p in range(1, parts + 1):
        chunk = [tuple(r[c] for c in names) for r in rows if r["_part"] == p]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/stage/{p:03d}")
    return folder


def _publish(spark, folder, upto):
    """Move staged arrival files 1..upto into the landing folder."""
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for p in range(1, upto + 1):
        src = jvm.org.apache.hadoop.fs.Path(f"{folder}/stage/{p:03d}")
        if not fs.exists(src):
            continue
        for st in fs.listStatus(src):
            if st.getPath().getName().endswith(".parquet"):
                fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{folder}/land/{p:03d}.parquet"))


def _land_one_by_one(spark, rows, schema):
    """A folder with one file for each row."""
    folder = tempfile.mkdtemp(prefix="one-by-one-")
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_upsert_survives_stop_and_replay(spark, root_odd):
    rows = read_table(spark, root_odd, "ride_trips")
    path = tempfile.mkdtemp(prefix="upsert-") + "/target"
    upsert_by_day(spark, rows, path, days_per_commit=5, stop_after_commits=2)
    store = upsert_by_day(spark, rows, path, days_per_commit=3)
    # Replaying every batch after the end changes nothing.
    store.commit({"target": store.read("target", rows.schema)}, [])
    again = upsert_by_day(spark, rows, path, days_per_commit=1)
    got = again.read("target", rows.schema).select(*inc.UPSERT_COLUMNS)
    oracle.compare_in_duckdb(got, oracle.duck(root_odd), inc.RIDE_TRIPS_UPSERT_SQL)


def test_upsert_merges_late_rows_of_a_recorded_day(spark):
    schema = "trip_id string, received_at timestamp_ntz, fare double"
    morning, noon, evening = (dt.datetime(2024, 1, 1, h) for h in (8, 12, 20))
    rows = [("a", noon, 1.0), ("b", noon, 2.0)]
    path = tempfile.mkdtemp(prefix="upsert-late-") + "/target"
    upsert_by_day(spark, spark.createDataFrame(rows, schema), path)
    late = rows + [("a", evening, 3.0), ("b", morning, 4.0), ("c", noon, 5.0)]
    store = upsert_by_day(spark, spark.createDataFrame(late, schema), path)
    found = {r["trip_id"]: r["fare"] for r in store.read("target", spark.createDataFrame([], schema).schema).collect()}
    assert found == {"a": 3.0, "b": 2.0, "c": 5.0}
    assert upsert_by_day(spark, spark.createDataFrame(late, schema), path).version() == store.version() == 1


def test_upsert_of_many_days_needs_few_commits(spark):
    schema = "trip_id string, received_at timestamp_ntz, fare double"
    start = dt.datetime(2024, 1, 1)
    rows = [(f"t{i % 50}", start + dt.timedelta(days=i), float(i)) for i in range(64)]
    store = upsert_by_day(spark, spark.createDataFrame(rows, schema), tempfile.mkdtemp(prefix="upsert-days-") + "/target",
                          days_per_commit=1)
    assert store.version() + 1 == 7  # 1, 1, 2, 4, ... days
    found = {r["trip_id"]: r["fare"] for r in store.read("target", spark.createDataFrame([], schema).schema).collect()}
    assert found == {f"t{i}": float(i + 50 if i < 14 else i) for i in range(50)}


def test_upsert_matches_sql(spark, root_small):
    got = inc.ride_trips_upsert(spark, root_small)
    oracle.compare_in_duckdb(got, oracle.duck(root_small), inc.RIDE_TRIPS_UPSERT_SQL)


def test_ride_stream_resumes_with_late_files(spark, root_odd):
    folder = _arrival_files(spark, root_odd, "ride_trips", "received_at", 4)
    base = tempfile.mkdtemp(prefix="ride-stream-")
    _publish(spark, folder, 2)
    jobs.ride_area_counts_stream(spark, f"{folder}/land", "*.parquet", f"{base}/store", f"{base}/ck")
    _publish(spark, folder, 4)
    got = jobs.ride_area_counts_stream(spark, f"{folder}/land", "*.parquet", f"{base}/store", f"{base}/ck")
    oracle.compare_in_duckdb(got, oracle.duck(root_odd), inc.RIDE_STREAM_AREA_COUNTS_SQL)


def test_ride_stream_takes_many_files_in_few_commits_and_keeps_few_versions(spark):
    schema = "trip_id string, received_at timestamp_ntz, pickup_community_area int, trip_start_timestamp timestamp_ntz, fare double"
    start = dt.datetime(2024, 1, 1, 8)
    # Every trip moves from area 1 to area 2 by a correction in a later file; the last file repeats old rows.
    rows = [(f"t{i % 6}", start + dt.timedelta(days=i), 1 + i // 6, start, 1.0 + i // 6) for i in range(12)] + [("t0", start, 1, start, 1.0)]
    folder = _land_one_by_one(spark, rows, schema)
    got = jobs.ride_area_counts_stream(spark, folder, "*.parquet", f"{folder}-store", f"{folder}-ck")
    assert [tuple(r) for r in got.collect()] == [(2, start, 6, 12.0)]
    assert jobs.SnapshotStore(spark, f"{folder}-store").version() + 1 <= jobs.MAX_BATCHES
    assert len([f for f in os.listdir(f"{folder}-store") if f.startswith("v")]) <= 2


def test_ride_stream_matches_sql(spark, root_small):
    got = inc.ride_stream_area_counts(spark, root_small)
    oracle.compare_in_duckdb(got, oracle.duck(root_small), inc.RIDE_STREAM_AREA_COUNTS_SQL)


def test_bike_stream_takes_many_files_in_few_commits(spark):
    hour = dt.datetime(2024, 1, 1, 8)
    rows = [(i % 7, 5, hour, " Casual Member" if i % 7 < 2 else "annual") for i in range(9)]
    folder = _land_one_by_one(spark, rows, "trip_id bigint, start_station_id int, start_time timestamp_ntz, user_type string")
    got = jobs.bike_station_hour_stream(spark, folder, "*.parquet", f"{folder}-store", f"{folder}-ck")
    assert [tuple(r) for r in got.collect()] == [(5, hour, 7, 2)]
    assert jobs.SnapshotStore(spark, f"{folder}-store").version() + 1 <= jobs.MAX_BATCHES


def test_fleet_stream_takes_many_files_in_few_commits(spark):
    # Made-up payloads of one car.
    body = '{"Status": "Success", "Response": {"Cars": {"c1": {"ID": "c1", "Make": "M%d", "Seats": 4, "Location": [{"LocationID": 1}]}}}}'
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(hours=i), 200, body % i) for i in range(9)]
    folder = _land_one_by_one(spark, rows, "payload_id bigint, fetched_at timestamp_ntz, http_status int, body string")
    got = jobs.fleet_car_state_stream(spark, folder, "*.parquet", f"{folder}-store", f"{folder}-ck")
    assert [tuple(r) for r in got.collect()] == [("c1", start + dt.timedelta(hours=8), "M8", None, 4, 9, 9)]
    assert jobs.SnapshotStore(spark, f"{folder}-store").version() + 1 <= jobs.MAX_BATCHES


def test_bike_stream_resumes_and_drops_repeats(spark, root_odd):
    folder = _arrival_files(spark, root_odd, "bike_trips", "start_time", 3)
    base = tempfile.mkdtemp(prefix="bike-stream-")
    _publish(spark, folder, 1)
    jobs.bike_station_hour_stream(spark, f"{folder}/land", "*.parquet", f"{base}/store", f"{base}/ck")
    _publish(spark, folder, 3)
    got = jobs.bike_station_hour_stream(spark, f"{folder}/land", "*.parquet", f"{base}/store", f"{base}/ck")
    oracle.compare_in_duckdb(got, oracle.duck(root_odd), inc.BIKE_STREAM_STATION_HOUR_COUNTS_SQL)


def _fleet_batch_answer(spark, root):
    from urbanflow.sources import fleet
    c = fleet.cars(read_table(spark, root, "fleet_payloads"))
    latest = F.max(F.struct("fetched_at", "payload_id", "make", "model", "seats")).alias("v")
    seats = fleet.counted(read_table(spark, root, "fleet_payloads")).select(
        "payload_id", F.explode("doc.Response.Cars").alias("car_id", "car")).select(
        "payload_id", "car_id", F.col("car.Seats").alias("seats"))
    return (c.join(seats, ["payload_id", "car_id"]).groupBy("car_id")
            .agg(latest, F.count(F.lit(1)).alias("payloads"), F.sum("n_locations").cast("bigint").alias("bookings"))
            .select("car_id", F.col("v.fetched_at").cast("timestamp_ntz").alias("last_seen"), "v.make", "v.model",
                    "v.seats", "payloads", "bookings"))


def test_fleet_stream_equals_batch(spark, root_odd):
    folder = _arrival_files(spark, root_odd, "fleet_payloads", "fetched_at", 3)
    base = tempfile.mkdtemp(prefix="fleet-stream-")
    _publish(spark, folder, 2)
    jobs.fleet_car_state_stream(spark, f"{folder}/land", "*.parquet", f"{base}/store", f"{base}/ck")
    _publish(spark, folder, 3)
    got = jobs.fleet_car_state_stream(spark, f"{folder}/land", "*.parquet", f"{base}/store", f"{base}/ck")
    want = _fleet_batch_answer(spark, root_odd)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
