"""Amount classes fitted by k-means on log amounts, initialized from the fixed cutoffs."""

import math
from decimal import ROUND_FLOOR, Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, when

from tallymill.functions.classes import DEFAULT_CUTOFFS, Cutoffs
from tallymill.operators.quantiles import build_histogram
from tallymill.plans.merge import join_weighted
from tallymill.schemas import MONEY_TOTAL
from tallymill.sources.tables import BankTables, DataFolder


def _summarise_classes(histogram: DataFrame, assignment: Column) -> DataFrame:
    weight = col("weight")
    return histogram.groupBy(assignment.alias("classification")).agg(
        F.sum(weight).alias("transaction_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        (F.sum(log("amount") * weight) / F.sum(weight)).alias("centre"),
    )


def _compute_centroids(histogram: DataFrame, assignment: Column) -> list[Row]:
    """Collect the centroid and size of each non-empty class (at most three), in ascending centroid order."""
    class_stats = _summarise_classes(histogram, assignment)
    return sorted(
        class_stats.select("centre", "classification", "transaction_count").collect()
    )


def _class_boundary(lower: Row, upper: Row) -> Column:
    """Return the largest amount assigned to the lower class. Ties go to the lower class despite rounding error."""
    midpoint = math.exp((lower.centre + upper.centre) / 2) * (1 + 1e-12)
    # Codegen inlines double literals but not decimals, so a decimal lets every iteration reuse the compiled code.
    return lit(Decimal(midpoint).quantize(Decimal("0.01"), ROUND_FLOOR)).cast(
        MONEY_TOTAL
    )


def _nearest_class(centroids: list[Row]) -> Column:
    """Assign each amount to its nearest centroid. In one dimension, the decision boundaries are the midpoints."""
    boundary_cases = (
        when(col("amount") <= _class_boundary(lower, upper), lower.classification)
        for lower, upper in pairwise(centroids)
    )
    return coalesce(*boundary_cases, lit(centroids[-1].classification))


def fit_amount_classes(
    tables: BankTables,
    initial_cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    max_iterations: int = 20,
) -> DataFrame:
    """Run k-means on the positive merged amounts and return each class's size, range and geometric mean.

    Transactions are scanned once. The iterations run over a histogram of distinct amounts and their weights.
    """
    histogram = build_histogram(
        join_weighted(tables.where(col("amount") > 0)), [], "amount", col("copies")
    )
    assignment, sizes = initial_cutoffs.classify(), []
    for _ in range(max_iterations):
        centroids = _compute_centroids(histogram, assignment)
        # Classes are intervals, so unchanged sizes mean that the assignments have converged.
        sizes, previous_sizes = [row.transaction_count for row in centroids], sizes
        if sizes == previous_sizes:
            break
        assignment = _nearest_class(centroids)
    return (
        _summarise_classes(histogram, assignment)
        .withColumn("typical_amount", exp("centre"))
        .drop("centre")
    )


def fitted_amount_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low, medium and high amount classes with cutoffs fitted to the data."""
    return fit_amount_classes(DataFolder(spark, data_dir).bank())
