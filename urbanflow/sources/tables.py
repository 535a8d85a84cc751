"""Table access by name, the generic file sources and sinks, and tables that jobs write between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflow.session import run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_months(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read monthly Parquet files as one table in a single scan."""
    return spark.read.parquet(*paths)


def read_csv(spark: SparkSession, paths: str | list[str], schema) -> DataFrame:
    """Headed CSV with a declared schema; malformed values become null."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(paths)


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    """A JSON array (or lines) of records read with a declared schema."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the table read back, which also cuts lineage."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.schema(df.schema).option("header", True)
    return reader.load(path)


def persist_result(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's table to a fresh folder under the shared work root and read it back."""
    return write_table(df, run_dir(df.sparkSession, name), partition_by=partition_by)


class LatestTable:
    """A table that a job writes for its own next steps; only its latest version is kept.

    Pass each round a plan that reads only the table that the last ``write`` returned,
    and call ``remove`` once later results no longer read it.
    """

    def __init__(self, name: str):
        self.name, self.path, self.spark = name, None, None

    def write(self, df: DataFrame) -> DataFrame:
        path = run_dir(df.sparkSession, self.name)
        table = write_table(df, path)
        self.remove()
        self.path, self.spark = path, df.sparkSession
        return table

    def remove(self) -> None:
        """Remove the folder that the last ``write`` made."""
        if self.path:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self.path = None
