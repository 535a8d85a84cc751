"""Structured Streaming jobs over files that arrive in a folder.

Each job reads Parquet files as a stream, keeps its state under a checkpoint
folder, and publishes its result table to a :class:`SnapshotStore`.  Files that
wait together are taken in a few micro-batches, since each one publishes the
whole table again.  Running a job again with the same folders resumes
from the last committed micro-batch; a batch replayed after a crash changes
nothing, because the store records which batches it has applied.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.functions.time import floor_hour
from urbanflow.sources import fleet
from urbanflow.streaming.store import SnapshotStore


#: Micro-batches that a run needs at most, however many files wait.
MAX_BATCHES = 4


def file_stream(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Parquet files in ``folder`` matching ``pattern``, read as a stream, oldest first."""
    files = spark.read.option("pathGlobFilter", pattern).parquet(folder)
    return (spark.readStream.schema(files.schema).option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", max(1, math.ceil(len(files.inputFiles()) / MAX_BATCHES))).parquet(folder))


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ----------------------------------------------------------------- ride counts

RIDE_STATE = T.StructType([
    T.StructField("trip_id", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("pickup_community_area", T.IntegerType()), T.StructField("hour", T.TimestampNTZType()),
    T.StructField("fare", T.DoubleType())])
AREA_COUNTS = T.StructType([
    T.StructField("pickup_community_area", T.IntegerType()), T.StructField("hour", T.TimestampNTZType()),
    T.StructField("rides", T.LongType()), T.StructField("fare_total", T.DoubleType()),
    T.StructField("fares", T.LongType())])


#: Stands for a missing arrival time, which any known one replaces.
_NO_ARRIVAL = dt.datetime(1, 1, 1)


def _contribution(df: DataFrame, prefix: str, sign: int) -> DataFrame:
    area, hour, fare = (F.col(f"{prefix}{c}") for c in ("pickup_community_area", "hour", "fare"))
    return df.select(area.alias("pickup_community_area"), hour.alias("hour"), F.lit(sign).cast("bigint").alias("rides"),
                     (F.lit(sign) * F.coalesce(fare, F.lit(0.0))).alias("fare_total"),
                     (F.lit(sign) * fare.isNotNull().cast("bigint")).alias("fares"))


def merge_ride_versions(trips: DataFrame, rows: DataFrame) -> DataFrame:
    """Current version of every trip, and what became of the stored one.

    ``changed`` marks trips that ``rows`` brought or corrected; the columns
    ``old_...`` hold the stored version, if ``old_received_at`` is there.
    Stored and new rows meet in one aggregation.
    """
    values = [c for c in RIDE_STATE.names if c != "trip_id"]
    both = trips.withColumn("_stored", F.lit(True)).unionByName(rows.withColumn("_stored", F.lit(False)))
    arrived = F.when(~F.col("_stored"), F.col("received_at"))
    pairs = both.groupBy("trip_id").agg(
        *[F.max(F.when(F.col("_stored"), F.col(c))).alias(f"old_{c}") for c in values],  # one stored row per trip
        *[(F.max(arrived) if c == "received_at" else F.max_by(c, arrived)).alias(f"new_{c}") for c in values])
    changed = F.col("new_received_at").isNotNull() & (
        F.col("old_received_at").isNull() | (F.col("new_received_at") > F.col("old_received_at")))
    pairs = pairs.withColumn("changed", changed)
    return pairs.select("trip_id", *[F.when(F.col("changed"), F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")).alias(c) for c in values],
                        "changed", *[f"old_{c}" for c in values])


def apply_ride_batch(store: SnapshotStore, batch: DataFrame, batch_id: str) -> None:
    """Fold one micro-batch of ride rows into per-trip versions and area-hour counts.

    Only trips whose version changes contribute: the replaced version is
    subtracted from its area and hour and the new one added, so a late
    correction moves the counts without recomputing them.
    """
    if batch_id in store.applied():
        return
    rows = batch.select("trip_id", F.coalesce("received_at", F.lit(_NO_ARRIVAL).cast("timestamp_ntz")).alias("received_at"),
                        F.col("pickup_community_area").cast("int"),
                        floor_hour("trip_start_timestamp").alias("hour"), F.col("fare").cast("double"))
    before = store.read("counts", AREA_COUNTS)

    def counts(trips: DataFrame) -> DataFrame:
        changed = trips.where("changed")
        return (before.unionByName(_contribution(changed, "", 1))
                .unionByName(_contribution(changed.where("old_received_at is not null"), "old_", -1))
                .groupBy("pickup_community_area", "hour")
                .agg(F.sum("rides").alias("rides"), F.sum("fare_total").alias("fare_total"),
                     F.sum("fares").alias("fares"))
                .where(F.col("rides") > 0))

    store.commit({"trips": merge_ride_versions(store.read("trips", RIDE_STATE), rows), "counts": counts}, [batch_id])


def ride_area_counts_stream(spark: SparkSession, folder: str, pattern: str, store_path: str,
                            checkpoint: str) -> DataFrame:
    """Hourly pickup counts per community area, kept current as ride files arrive."""
    store = SnapshotStore(spark, store_path)
    stream = file_stream(spark, folder, pattern)
    _run(stream.writeStream.foreachBatch(lambda b, i: apply_ride_batch(store, b, str(i))), checkpoint)
    return area_counts_view(store)


def area_counts_view(store: SnapshotStore) -> DataFrame:
    c = store.read("counts", AREA_COUNTS)
    return c.select("pickup_community_area", "hour", "rides",
                    F.when(F.col("fares") > 0, F.col("fare_total")).alias("fare_sum"))


# ----------------------------------------------------------------- bike station hours

STATION_HOURS = T.StructType([
    T.StructField("station_id", T.IntegerType()), T.StructField("hour", T.TimestampNTZType()),
    T.StructField("departures", T.LongType()), T.StructField("casual", T.LongType())])


def _replace_keys(store: SnapshotStore, name: str, schema: T.StructType, updated: DataFrame,
                  keys: list[str], batch_id: str) -> None:
    """Publish rows from an update-mode aggregate: each carries its key's full total."""
    if batch_id in store.applied():
        return
    kept = store.read(name, schema).join(updated.select(*keys), keys, "left_anti")
    store.commit({name: kept.unionByName(updated.select(*schema.names))}, [batch_id])


def bike_station_hour_stream(spark: SparkSession, folder: str, pattern: str, store_path: str,
                             checkpoint: str) -> DataFrame:
    """Departures per start station and hour; repeated deliveries of a trip count once.

    Repeats are dropped by trip id in the stream's own de-duplication state
    (rows with equal trip id are exact copies in the feed), and the counts are
    a streaming aggregation in update mode whose changed rows replace the
    published ones.
    """
    store = SnapshotStore(spark, store_path)
    casual = (F.lower(F.trim(F.col("user_type"))) == "casual member").cast("bigint")
    counts = (file_stream(spark, folder, pattern)
              .dropDuplicates(["trip_id"])
              .groupBy(F.col("start_station_id").cast("int").alias("station_id"),
                       floor_hour("start_time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("departures"), F.sum(casual).alias("casual")))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda b, i: _replace_keys(store, "counts", STATION_HOURS, b, ["station_id", "hour"], str(i)))
    _run(writer, checkpoint)
    return store.read("counts", STATION_HOURS)


# ----------------------------------------------------------------- fleet car state

CAR_STATE = T.StructType([
    T.StructField("car_id", T.StringType()), T.StructField("last_seen", T.TimestampNTZType()),
    T.StructField("payload_id", T.LongType()), T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()), T.StructField("seats", T.IntegerType()),
    T.StructField("payloads", T.LongType()), T.StructField("bookings", T.LongType())])


def _car_partials(payloads: DataFrame) -> DataFrame:
    cars = fleet.counted(payloads).select(
        "payload_id", "fetched_at", F.explode("doc.Response.Cars").alias("car_id", "car"))
    return cars.select(
        "car_id", F.col("fetched_at").cast("timestamp_ntz").alias("last_seen"), "payload_id",
        F.col("car.Make").alias("make"), F.col("car.Model").alias("model"), F.col("car.Seats").alias("seats"),
        F.lit(1).cast("bigint").alias("payloads"),
        F.coalesce(F.size(F.col("car.Location")), F.lit(0)).cast("bigint").alias("bookings"))


def merge_car_state(state: DataFrame, partial: DataFrame) -> DataFrame:
    """Latest make/model/seats by (fetch time, payload id); payload and booking counts add up."""
    both = state.unionByName(partial.withColumn("bookings", F.greatest("bookings", F.lit(0))))
    latest = F.max(F.struct("last_seen", "payload_id", "make", "model", "seats")).alias("v")
    return both.groupBy("car_id").agg(latest, F.sum("payloads").alias("payloads"),
                                      F.sum("bookings").alias("bookings")).select(
        "car_id", "v.last_seen", "v.payload_id", "v.make", "v.model", "v.seats", "payloads", "bookings")


def apply_fleet_batch(store: SnapshotStore, batch: DataFrame, batch_id: str) -> None:
    if batch_id in store.applied():
        return
    outcomes = {r["outcome"]: r["n"] for r in
                fleet.parse_payloads(batch).groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = dict(store.extra())
    for k, n in outcomes.items():
        totals[k] = totals.get(k, 0) + n
    state = merge_car_state(store.read("cars", CAR_STATE), _car_partials(batch))
    store.commit({"cars": state}, [batch_id], extra=totals)


def fleet_car_state_stream(spark: SparkSession, folder: str, pattern: str, store_path: str,
                           checkpoint: str) -> DataFrame:
    """Each car's latest state and booking count, kept current as payload files arrive.

    Payload outcomes (counted, bad status, unparsable) are totalled with every
    commit and can be read from ``SnapshotStore.extra()``.
    """
    store = SnapshotStore(spark, store_path)
    _run(file_stream(spark, folder, pattern).writeStream.foreachBatch(
        lambda b, i: apply_fleet_batch(store, b, str(i))), checkpoint)
    return store.read("cars", CAR_STATE).select("car_id", "last_seen", "make", "model", "seats",
                                                "payloads", "bookings")
