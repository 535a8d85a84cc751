"""Fleet feed payloads: JSON bodies flattened to cars, bookings and depots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.functions.time import epoch_to_ntz

LOCATION = T.StructType([T.StructField("LocationID", T.LongType()), T.StructField("StartTime", T.LongType()),
                         T.StructField("EndTime", T.LongType())])
CAR = T.StructType([
    T.StructField("ID", T.StringType()), T.StructField("Make", T.StringType()), T.StructField("Model", T.StringType()),
    T.StructField("Year", T.IntegerType()), T.StructField("Colour", T.StringType()),
    T.StructField("Category", T.StringType()), T.StructField("Class", T.StringType()),
    T.StructField("ExceptionClass", T.StringType()), T.StructField("Seats", T.IntegerType()),
    T.StructField("FuelType", T.StringType()), T.StructField("Accessories", T.ArrayType(T.StringType())),
    T.StructField("Location", T.ArrayType(LOCATION))])
DEPOT = T.StructType([T.StructField("LocationID", T.LongType()), T.StructField("Name", T.StringType()),
                      T.StructField("Latitude", T.DoubleType()), T.StructField("Longitude", T.DoubleType())])
PAYLOAD = T.StructType([
    T.StructField("Status", T.StringType()),
    T.StructField("Response", T.StructType([
        T.StructField("Cars", T.MapType(T.StringType(), CAR)),
        T.StructField("Locations", T.ArrayType(DEPOT))])),
    T.StructField("_corrupt", T.StringType())])


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body) and ``outcome``: counted, bad_status or unparsable."""
    doc = F.from_json("body", PAYLOAD, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    p = payloads.withColumn("doc", doc)
    parsed = F.col("body").isNotNull() & F.col("doc").isNotNull() & F.col("doc._corrupt").isNull()
    outcome = (F.when(~parsed | F.col("doc.Status").isNull(), "unparsable")
               .when(F.col("doc.Status") == "Success", "counted").otherwise("bad_status"))
    return p.withColumn("outcome", outcome)


def counted(payloads: DataFrame) -> DataFrame:
    return parse_payloads(payloads).where(F.col("outcome") == "counted")


def payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Number of payloads per outcome (counted, bad_status, unparsable)."""
    return parse_payloads(payloads).groupBy("outcome").agg(F.count(F.lit(1)).alias("payloads"))


def _cars(p: DataFrame) -> DataFrame:
    return p.select("payload_id", "fetched_at", F.explode("doc.Response.Cars").alias("car_id", "car"))


def _accessories() -> F.Column:
    return F.array_join(F.coalesce(F.col("car.Accessories"), F.array().cast("array<string>")), ", ")


def car_locations(payloads: DataFrame) -> DataFrame:
    """One row per car and booked location of every counted payload."""
    c = _cars(counted(payloads))
    return c.select("payload_id", "car_id", "car", F.explode("car.Location").alias("loc")).select(
        "payload_id", "car_id", F.col("car.Make").alias("make"), F.col("car.Model").alias("model"),
        F.col("car.Year").alias("year"), F.col("car.Category").alias("category"),
        F.col("car.ExceptionClass").alias("exception_class"), F.col("car.Seats").alias("seats"),
        F.col("car.FuelType").alias("fuel_type"), _accessories().alias("accessories"),
        F.col("loc.LocationID").alias("location_id"), epoch_to_ntz("loc.StartTime").alias("start_time"),
        epoch_to_ntz("loc.EndTime").alias("end_time"))


def cars(payloads: DataFrame) -> DataFrame:
    """One row per car per counted payload, with its number of bookings."""
    c = _cars(counted(payloads))
    return c.select(
        "payload_id", "fetched_at", "car_id", F.col("car.Make").alias("make"), F.col("car.Model").alias("model"),
        F.col("car.Year").alias("year"), F.col("car.Colour").alias("colour"), _accessories().alias("accessories"),
        F.coalesce(F.size("car.Location"), F.lit(0)).alias("n_locations"))


def depots(payloads: DataFrame) -> DataFrame:
    """The depot list of every counted payload that carries one."""
    p = counted(payloads)
    return p.select("payload_id", F.explode("doc.Response.Locations").alias("d")).select(
        "payload_id", F.col("d.LocationID").alias("location_id"), F.col("d.Name").alias("name"),
        F.col("d.Latitude").alias("latitude"), F.col("d.Longitude").alias("longitude"))
