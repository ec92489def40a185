"""Exact order statistics and outlier bounds that never collect a large group into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, first, greatest, least, lit, sqrt, when

from packflow.operators.keyed import salted_join, union_all
from packflow.operators.ordered import running_total, scan_groups
from packflow.session import scratch_table

_TOLERANCE = 1e-6


def exact_median(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``median`` per key from a histogram with one ``count`` per key and ``value``."""
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias("size"))
    cumulative = scan_groups(
        histogram, keys, ["value"], reached=running_total(col("count"))
    )
    is_median_bin = "2 * reached >= size and 2 * (reached - count) <= size"
    median_bins = salted_join(cumulative, totals, keys).filter(is_median_bin)
    return median_bins.groupBy(*keys).agg(avg("value").alias("median"))


def sigma_clip(df: DataFrame, key: str, sigmas: float = 3.0) -> DataFrame:
    """Iteratively remove ``value`` outliers per key until none remain.

    Returns the total and retained record counts, the number of passes that removed rows, and the
    mean and population standard deviation of the retained values. Values are pre-aggregated into a
    histogram. Those retained form an interval, so a pass is one aggregation that narrows its bounds.
    """
    histogram = scratch_table(df.groupBy(key, "value").count())
    value = col("value")
    count = col("count")
    mean = col("mean")
    threshold = sigmas * col("deviation") + _TOLERANCE
    has_outliers = (col("low") < mean - threshold) | (col("high") > mean + threshold)
    active = histogram.groupBy(key).agg(
        F.sum(count).alias("records"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (F.sum(value * count) / F.sum(count)).alias("mean"),
    )
    converged = []
    while True:
        moments = scratch_table(_moments_within_bounds(histogram, active, key))
        converged.append(
            moments.filter(~has_outliers).withColumn("passes", lit(len(converged)))
        )
        active = moments.filter(has_outliers).withColumns(
            {
                "low": greatest("low", mean - threshold),
                "high": least("high", mean + threshold),
            }
        )
        if active.isEmpty():
            clipped = union_all(converged)
            return clipped.select(
                key, "records", "kept_records", "passes", "mean", "deviation"
            )


def _moments_within_bounds(
    histogram: DataFrame, bounds: DataFrame, key: str
) -> DataFrame:
    value, count = col("value"), col("count")
    # Centre on the previous mean to keep the sum of squares numerically stable.
    offset = value - col("mean")
    mean_shift = F.sum(offset * count) / F.sum(count)
    variance = F.sum(offset * offset * count) / F.sum(count) - mean_shift * mean_shift
    stddev = when(F.min(value) < F.max(value), sqrt(greatest(variance, lit(0.0))))
    inliers = salted_join(histogram, bounds, [key]).filter(
        value.between(col("low"), col("high"))
    )
    return inliers.groupBy(key, "records").agg(
        F.sum(count).alias("kept_records"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (first("mean") + mean_shift).alias("mean"),
        stddev.otherwise(0.0).alias("deviation"),
    )
