"""Summary statistics, outlier scores and moments.

Quantiles use Spark's exact ``percentile`` aggregate: its buffer holds one
count per distinct value, which stays small for money, distances and whole
seconds however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_form(df: DataFrame, ids: list[str], measures: list[str], name: str = "measure",
              value: str = "value") -> DataFrame:
    """One row per id and measure, values cast to double."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(ids, measures, name, value)


def describe(df: DataFrame, measures: list[str], by: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per measure."""
    by = list(by or [])
    lf = long_form(df, by, measures).where(F.col("value").isNotNull())
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = lf.groupBy(*by, "measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    return agg.select(
        *by, "measure", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"), "max",
    )


def log_shift(x: F.Column, min_value: F.Column) -> F.Column:
    """ln(1 + x + s) with s = |min| + 1 when the minimum is not positive."""
    s = F.when(min_value <= 0, F.abs(min_value) + 1).otherwise(F.lit(0.0))
    return F.log1p(x + s)


def outlier_scores(long_df: DataFrame, z: float = 3.0, k: float = 1.5, by: str = "measure",
                   value: str = "value", log_space: bool = True) -> DataFrame:
    """Add zscore, z_flag, iqr_flag and confidence to a long table.

    Statistics are taken per ``by`` over non-null values (in log space by
    default), joined back as one small row per group.
    """
    mins = long_df.groupBy(by).agg(F.min(value).alias("_min"))
    shifted = long_df.join(F.broadcast(mins), by)
    y = log_shift(F.col(value), F.col("_min")) if log_space else F.col(value)
    shifted = shifted.withColumn("_y", y)
    stats = shifted.groupBy(by).agg(
        F.avg("_y").alias("_mean"),
        F.stddev_pop("_y").alias("_std"),
        F.percentile("_y", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
    ).select(by, "_mean", "_std", F.col("_q")[0].alias("_q1"), F.col("_q")[1].alias("_q3"))
    j = shifted.join(F.broadcast(stats), by)
    iqr = F.col("_q3") - F.col("_q1")
    lo = F.col("_q1") - F.lit(k) * iqr
    hi = F.col("_q3") + F.lit(k) * iqr
    yv = F.col("_y")
    zs = F.try_divide(yv - F.col("_mean"), F.col("_std"))
    outside = (yv < lo) | (yv > hi)
    dist = F.when(yv < lo, lo - yv).when(yv > hi, yv - hi).otherwise(F.lit(0.0))
    term2 = F.when(iqr == 0, F.when(outside, F.lit(1.0)).otherwise(F.lit(0.0))) \
        .otherwise(F.least(F.try_divide(dist, iqr), F.lit(1.0)))
    term1 = F.least(F.abs(zs) / F.lit(z), F.lit(1.0))
    present = yv.isNotNull()
    out = (j.withColumn("zscore", F.when(present, zs))
           .withColumn("z_flag", F.when(present, F.abs(zs) > F.lit(z)))
           .withColumn("iqr_flag", F.when(present, outside))
           .withColumn("confidence", F.when(present, (term1 + term2) / 2)))
    return out.drop("_min", "_y", "_mean", "_std", "_q1", "_q3")


def adjusted_skew(x: F.Column) -> list[F.Column]:
    """Moments for the bias-adjusted sample skewness of ``x``."""
    return [F.count(x), F.avg(x), F.stddev_pop(x), F.skewness(x)]


def skew_from(n: F.Column, m2_std: F.Column, g1: F.Column) -> F.Column:
    """g1 * sqrt(n(n-1)) / (n-2); null when n < 3 or the variance is 0."""
    return F.when((n >= 3) & (m2_std > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))
