"""Limits on what tasks hold at once: broadcast sides and batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000
#: Rows with texts that Spark hands to a Python worker at once.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def broadcast_known(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Beyond that it is returned as it is, and Spark joins it by a shuffle with
    the same result.  Pass a written or cheap table: it is counted once.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Jobs that run in this block hand at most ``rows`` rows at once to Python.

    A batch lies in the memory of both the executor and its worker, and texts are long.
    """
    before = int(spark.conf.get(_BATCH_SETTING))
    spark.conf.set(_BATCH_SETTING, str(min(before, rows) if before > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, str(before))
