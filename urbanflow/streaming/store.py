"""Committed snapshots of keyed tables, shared by upserts and stream sinks.

A store is a folder holding numbered versions.  Each version holds one or more
named Parquet tables that belong together (for example running counts and the
trip versions they were computed from).  A version becomes visible only when
its commit marker, written last, names it together with the batches it
applied.  A job that stops between writing a version and its marker leaves the
previous version current; on restart it applies the same batches again, and
because every merge here keeps the greatest version of a key, applying a batch
twice gives the same table as applying it once.

A run removes the versions that it wrote itself once they are two commits old,
so the folder does not grow with the number of commits.  The version before the
current one stays for those who are still reading it.

The folder must live on storage that all executors share, normally under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SnapshotStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: list[int] = []

    # ------------------------------------------------------------------ markers

    def _markers(self) -> list[dict]:
        commits = self._Path(f"{self.path}/_commits")
        if not self._fs.exists(commits):
            return []
        out = []
        for status in self._fs.listStatus(commits):
            name = status.getPath().getName()
            if not name.endswith(".json"):
                continue
            stream = self._fs.open(status.getPath())
            try:
                reader = self.spark._jvm.java.io.BufferedReader(
                    self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                out.append(json.loads(reader.readLine()))
            finally:
                stream.close()
        return sorted(out, key=lambda m: m["version"])

    def version(self) -> int:
        """Greatest committed version, or -1 for an empty store."""
        markers = self._markers()
        return markers[-1]["version"] if markers else -1

    def applied(self) -> set[str]:
        """Every batch id named by a committed marker."""
        return {b for m in self._markers() for b in m["batches"]}

    def extra(self) -> dict:
        """Side figures recorded with the latest commit (e.g. rejected input counts)."""
        markers = self._markers()
        return markers[-1].get("extra", {}) if markers else {}

    # ------------------------------------------------------------------ tables

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Table ``name`` of the latest committed version, or an empty table."""
        v = self.version()
        if v < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/v{v:08d}/{name}")

    def commit(self, tables: dict[str, DataFrame | Callable[[DataFrame], DataFrame]], batches: list[str],
               extra: dict | None = None) -> int:
        """Write every table as the next version, then its marker; return the version.

        A function in place of a table gets the table written just before it, so
        that figures drawn from that table do not compute it again.
        """
        v = self.version() + 1
        last = None
        for name, table in tables.items():
            path = f"{self.path}/v{v:08d}/{name}"
            df = table(last) if callable(table) else table
            df.write.mode("overwrite").parquet(path)
            last = self.spark.read.schema(df.schema).parquet(path)
        marker = json.dumps({"version": v, "batches": sorted(batches), "extra": extra or {}})
        tmp = self._Path(f"{self.path}/_commits/.{v:08d}.json.tmp")
        out = self._fs.create(tmp, True)
        out.write(bytearray(marker.encode("utf-8")))
        out.close()
        self._fs.rename(tmp, self._Path(f"{self.path}/_commits/{v:08d}.json"))
        for old in [w for w in self._written if w < v - 1]:
            self._fs.delete(self._Path(f"{self.path}/v{old:08d}"), True)
            self._written.remove(old)
        self._written.append(v)
        return v
