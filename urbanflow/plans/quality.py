"""Sample quality reports: how well a monthly sample represents the ride table.

Both reports work on a tagged union of the full current ride table and its
monthly stratified sample, so every statistic for both data sets comes out of
the same aggregation pass.
"""

from __future__ import annotations

import re

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.functions.time import weekday0, year_month
from urbanflow.operators.stats import long_form
from urbanflow.plans.rides import RIDE_MEASURES, current_rides, stratified_sample

SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 42


def full_and_sample(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """Current rides tagged ``dataset`` = 'full', plus the monthly sample tagged 'sample'."""
    cur = current_rides(spark, root)
    sample = stratified_sample(cur, year_month("trip_start_timestamp"), fraction, seed).drop("_stratum")
    return (cur.withColumn("dataset", F.lit("full"))
            .unionByName(sample.select(*cur.columns).withColumn("dataset", F.lit("sample"))))


def kolmogorov_sf(lam: F.Column, terms: int = 100) -> F.Column:
    """P(K > lam) for the Kolmogorov distribution (asymptotic two-sample KS p-value)."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, k: acc + F.lit(2.0) * F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), series)))


def ks_statistics(tagged_long: DataFrame) -> DataFrame:
    """Two-sample KS statistic per measure from counts per distinct value.

    The running sums run over distinct values of a measure (bounded by its
    recorded precision, not by the row count), one window per measure.
    """
    v = tagged_long.where(F.col("value").isNotNull())
    per_value = v.groupBy("measure", "value").agg(
        F.sum((F.col("dataset") == "full").cast("bigint")).alias("nf"),
        F.sum((F.col("dataset") == "sample").cast("bigint")).alias("ns"))
    w = Window.partitionBy("measure").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy("measure")
    cdf = per_value.select(
        "measure",
        (F.sum("nf").over(w) / F.sum("nf").over(tot)).alias("ff"),
        (F.sum("ns").over(w) / F.sum("ns").over(tot)).alias("fs"),
        F.sum("nf").over(tot).alias("n_full"), F.sum("ns").over(tot).alias("n_sample"))
    return cdf.groupBy("measure").agg(F.max(F.abs(F.col("ff") - F.col("fs"))).alias("ks_stat"),
                                      F.first("n_full").alias("n_full"), F.first("n_sample").alias("n_sample"))


def _pct_diff(a: str, b: str) -> F.Column:
    return F.when(F.col(a) != 0, (F.col(b) - F.col(a)) / F.abs(F.col(a)) * 100)


def sample_fidelity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ride measure: summaries of full table and sample, their percent
    differences, and the KS test; per calendar category (weekday, month): the
    chi-square homogeneity test of sample against full table."""
    tagged = full_and_sample(spark, root)
    lf = long_form(tagged, ["dataset"], RIDE_MEASURES)
    summ = lf.groupBy("measure").pivot("dataset", ["full", "sample"]).agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.median("value").alias("median"))
    ks = ks_statistics(lf)
    rows = summ.join(ks, "measure")
    lam = F.col("ks_stat") * F.sqrt(F.col("n_full") * F.col("n_sample") / (F.col("n_full") + F.col("n_sample")))
    numeric = rows.select(
        "measure", F.lit("ks").alias("test"),
        "full_mean", "sample_mean", _pct_diff("full_mean", "sample_mean").alias("mean_diff_pct"),
        "full_std", "sample_std", _pct_diff("full_std", "sample_std").alias("std_diff_pct"),
        "full_median", "sample_median", _pct_diff("full_median", "sample_median").alias("median_diff_pct"),
        F.col("ks_stat").alias("statistic"), kolmogorov_sf(lam).alias("p_value"), F.lit(None).cast("int").alias("dof"))
    cats = []
    labelled = tagged.select((F.col("dataset") == "sample").cast("double").alias("label"),
                             weekday0("trip_start_timestamp").cast("double").alias("weekday"),
                             (F.month("trip_start_timestamp") - 1).cast("double").alias("month"))
    for name in ("weekday", "month"):
        vec = VectorAssembler(inputCols=[name], outputCol="features").transform(labelled)
        r = ChiSquareTest.test(vec, "features", "label").first()
        cats.append((name, "chi_square", float(r["statistics"][0]), float(r["pValues"][0]), int(r["degreesOfFreedom"][0])))
    categorical = spark.createDataFrame(cats, "measure string, test string, statistic double, p_value double, dof int")
    return numeric.unionByName(categorical, allowMissingColumns=True)


def outlier_method_comparison(spark: SparkSession, root: str, z: float = 3.0, k: float = 1.5) -> DataFrame:
    """Per method (z-score, IQR), data set (full, sample) and measure on the raw
    scale: outlier count, percent of all rows, fences, largest absolute z, and
    the sample-minus-full gap in rates."""
    tagged = full_and_sample(spark, root)
    lf = long_form(tagged, ["dataset"], RIDE_MEASURES)
    stats = lf.groupBy("dataset", "measure").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    stats = stats.select("dataset", "measure", "rows", "mu", "sd",
                         (F.col("q")[0] - F.lit(k) * (F.col("q")[1] - F.col("q")[0])).alias("iqr_lo"),
                         (F.col("q")[1] + F.lit(k) * (F.col("q")[1] - F.col("q")[0])).alias("iqr_hi"))
    j = lf.join(F.broadcast(stats), ["dataset", "measure"])
    absz = F.abs(F.try_divide(F.col("value") - F.col("mu"), F.col("sd")))
    agg = j.groupBy("dataset", "measure", "rows", "mu", "sd", "iqr_lo", "iqr_hi").agg(
        F.sum((absz > z).cast("bigint")).alias("z_count"), F.max(absz).alias("max_abs_z"),
        F.sum(((F.col("value") < F.col("iqr_lo")) | (F.col("value") > F.col("iqr_hi"))).cast("bigint")).alias("iqr_count"))
    zrows = agg.select("dataset", "measure", F.lit("zscore").alias("method"), F.col("z_count").alias("outliers"),
                       (F.col("z_count") / F.col("rows") * 100).alias("rate_pct"),
                       (F.col("mu") - F.lit(z) * F.col("sd")).alias("lower_fence"),
                       (F.col("mu") + F.lit(z) * F.col("sd")).alias("upper_fence"), "max_abs_z")
    irows = agg.select("dataset", "measure", F.lit("iqr").alias("method"), F.col("iqr_count").alias("outliers"),
                       (F.col("iqr_count") / F.col("rows") * 100).alias("rate_pct"),
                       F.col("iqr_lo").alias("lower_fence"), F.col("iqr_hi").alias("upper_fence"), "max_abs_z")
    both = zrows.unionByName(irows)
    full_rate = both.where(F.col("dataset") == "full").select("measure", "method", F.col("rate_pct").alias("_full"))
    return (both.join(full_rate, ["measure", "method"])
            .withColumn("rate_gap_pct", F.col("rate_pct") - F.col("_full")).drop("_full")
            .select("method", "dataset", "measure", "outliers", "rate_pct", "lower_fence", "upper_fence",
                    "max_abs_z", "rate_gap_pct"))


def object_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every stored file under ``root``: key relative to it, modification time and size.

    The listing is Spark's own file index (parallel for large folders); file
    contents are never read because only metadata columns are selected.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "modificationTime", "length"))
    folder = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "", root.rstrip("/"))
    relative = F.regexp_extract("path", re.escape(folder) + "/(.*)$", 1)
    return files.select(F.when(relative != "", relative).otherwise(F.col("path")).alias("key"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        F.col("length").alias("size_bytes"))
