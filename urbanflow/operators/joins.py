"""Size-checked collection of small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def collect_small(df: DataFrame, max_rows: int = 10_000) -> list:
    """Rows of a small dimension table, refusing anything above ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows, found more")
    return rows
