"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squish(c) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r"^ | $", "")


def nan_to_null(c) -> Column:
    """Replace NaN with SQL NULL so that aggregates and comparisons skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)
