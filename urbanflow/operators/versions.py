"""Version selection and exact de-duplication.

Both are aggregations, not windows: a partial aggregate runs before the
shuffle, so a key that holds a large share of the rows collapses to one row per
map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_versions(df: DataFrame, key: str = "trip_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order``.

    Each column is its own ``max_by`` aggregate, so columns that later steps
    do not use are pruned down to the scan, and fixed-width columns keep the
    hash aggregation path.  Rows tied on (key, order) must be copies of each
    other, as they are in the ride feed; otherwise a tie could mix values of
    the tied rows.
    """
    aggs = [F.max(order).alias(order) if c == order else F.max_by(c, order).alias(c)
            for c in df.columns if c != key]
    return df.groupBy(key).agg(*aggs).select(*df.columns)


def exact_distinct(df: DataFrame) -> DataFrame:
    """Exact repeated rows counted once."""
    return df.distinct()
