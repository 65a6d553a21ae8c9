"""Mean amount per customer after sigma clipping (iterative outlier removal).

A regular customer's rows are shuffled to one partition, where all iterations run as window functions. Hot customers
too large for one task stay distributed: each iteration aggregates their moments and narrows their clipping bounds.
"""

from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, stddev_samp, when
from pyspark.sql.types import DecimalType

from tallymill.functions.dates import floor_divide
from tallymill.functions.money import exact_mean, to_cents
from tallymill.operators.quantiles import build_histogram, with_median
from tallymill.operators.skew import split_hot_keys
from tallymill.plans.merge import join_tables
from tallymill.sources.tables import DataFolder
from tallymill.workspace import checkpoint

# Prevents rounding error from excluding an amount that lies exactly on the clipping threshold.
_TOLERANCE = 1 + 1e-12
_FULL_CENTS_RANGE = (-(10**18), 10**18)
# Sums of squared cents would overflow Spark's widest decimal, so cents are split into high and low digits in this base.
_BASE = 10**9


def _mark_kept_by_windows(df: DataFrame, sigmas: int, max_iterations: int) -> DataFrame:
    customer_window = Window.partitionBy("customer_id")
    remaining = col("remaining")
    stats = {
        "mean": avg(remaining).over(customer_window),
        "deviation": stddev_samp(remaining).over(customer_window),
    }
    threshold = col("deviation") * sigmas * _TOLERANCE
    inlier_value = when(
        (threshold > 0) & (F.abs(remaining - col("mean")) > threshold), None
    ).otherwise(remaining)
    # Subtract the median so that even the largest amounts keep cent precision as doubles.
    df = with_median(df, ["customer_id"], col("cents"), "median")
    df = df.withColumn("remaining", (col("cents") - col("median")).cast("double"))
    for _ in range(max_iterations):
        df = df.withColumns(stats).select(
            "customer_id", "cents", inlier_value.alias("remaining")
        )
    return df.withColumns({"weight": lit(1), "kept": remaining.isNotNull()})


def _mark_kept_by_ranges(
    histogram: DataFrame, sigmas: int, max_iterations: int
) -> DataFrame:
    """Flag inliers in a histogram of amounts.

    Use only for hot customers: each iteration collects and broadcasts one row per customer.
    """
    high = floor_divide(col("cents"), _BASE)
    low = pmod("cents", lit(_BASE))
    square_terms = {
        "high_high": high * high,
        "high_low": high * low,
        "low_low": low * low,
    }
    terms = {"n": lit(1), "sum": col("cents"), **square_terms}
    moments = [_weighted_sum(term).alias(name) for name, term in terms.items()]

    flagged_df, bounds = histogram.withColumn("kept", lit(True)), {}
    for _ in range(max_iterations):
        new_bounds = {
            row.customer_id: _sigma_clip_range(
                bounds.get(row.customer_id, _FULL_CENTS_RANGE), row, sigmas
            )
            for row in flagged_df.where("kept")
            .groupBy("customer_id")
            .agg(*moments)
            .collect()
        }
        if new_bounds == bounds:
            break
        bounds = new_bounds
        bounds_table = pa.table(
            [[*bounds], *zip(*bounds.values())], names=["customer_id", "least", "most"]
        )
        joined_df = histogram.join(
            broadcast(histogram.sparkSession.createDataFrame(bounds_table)),
            "customer_id",
        )
        flagged_df = joined_df.withColumn(
            "kept", col("cents").between(col("least"), col("most"))
        )
    return flagged_df


def _weighted_sum(term: Column) -> Column:
    return F.sum(term.cast(DecimalType(19, 0)) * col("weight"))


def _sigma_clip_range(
    bounds: tuple[int, int], moments: Row, sigmas: int
) -> tuple[int, int]:
    """Narrow `bounds` (in cents) to `sigmas` sample standard deviations of the mean, using exact integer arithmetic."""
    n, total = int(moments.n), int(moments.sum)
    if n < 2:
        return bounds
    sum_squares = (
        int(moments.high_high) * _BASE**2
        + 2 * int(moments.high_low) * _BASE
        + int(moments.low_low)
    )
    scaled_margin = isqrt(sigmas**2 * n * (n * sum_squares - total**2) // (n - 1))
    return max(bounds[0], -((scaled_margin - total) // n)), min(
        bounds[1], (total + scaled_margin) // n
    )


def _average_kept(flagged_df: DataFrame) -> DataFrame:
    inlier_weight = when(col("kept"), col("weight")).otherwise(0)
    return flagged_df.groupBy("customer_id").agg(
        F.sum(inlier_weight).alias("kept_count"),
        F.sum(col("weight") - inlier_weight).alias("removed_count"),
        exact_mean(
            _weighted_sum(when(col("kept"), col("cents"))) / 100, F.sum(inlier_weight)
        ).alias("clipped_avg"),
    )


def compute_clipped_averages(
    merged_df: DataFrame, sigmas: int = 3, max_iterations: int = 10
) -> DataFrame:
    """Return each customer's inlier count, outlier count and exact mean inlier amount.

    Each iteration removes amounts more than `sigmas` sample standard deviations from the mean of those remaining.
    """
    cents_df = checkpoint(
        merged_df.select("customer_id", to_cents(col("amount")).alias("cents"))
    )
    regular_df, hot_df = split_hot_keys(cents_df, ["customer_id"])
    averages = _average_kept(_mark_kept_by_windows(regular_df, sigmas, max_iterations))
    if hot_df is None:
        return averages
    return averages.union(
        _average_kept(
            _mark_kept_by_ranges(
                build_histogram(hot_df, ["customer_id"], "cents"),
                sigmas,
                max_iterations,
            )
        )
    )


def clipped_avg_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's mean amount, excluding outliers so that data entry errors do not distort it."""
    return compute_clipped_averages(join_tables(DataFolder(spark, data_dir).bank()))
