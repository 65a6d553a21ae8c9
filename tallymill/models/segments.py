"""Customer segmentation by transaction frequency, amount and share of deposits."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, stddev_pop

from tallymill.functions.money import DEPOSIT, flow_kind, log_abs_amount
from tallymill.models.regression import to_feature_vector
from tallymill.operators.rows import drop_incomplete
from tallymill.plans.merge import join_summary_to_holders, weighted_sum
from tallymill.sources.tables import BankTables, DataFolder
from tallymill.workspace import checkpoint

FEATURES = ("log_count", "mean_log_amount", "deposit_share")

# A standard deviation up to this value is floating-point noise, so the feature is treated as constant.
_MIN_SPREAD = 1e-9


def build_customer_features(tables: BankTables) -> DataFrame:
    """Compute `FEATURES` for every customer present in the merged data."""
    account_stats = (
        drop_incomplete(tables.transactions)
        .groupBy("account_id")
        .agg(
            count("*").alias("rows"),
            F.sum(log_abs_amount()).alias("log_sizes"),
            count_if(flow_kind() == DEPOSIT).alias("deposits"),
        )
    )
    row_count = weighted_sum("rows")
    return (
        join_summary_to_holders(account_stats, tables, "customer_id")
        .groupBy("customer_id")
        .agg(
            log(row_count).alias("log_count"),
            (weighted_sum("log_sizes") / row_count).alias("mean_log_amount"),
            (weighted_sum("deposits") / row_count).alias("deposit_share"),
        )
    )


def segment_customers(
    tables: BankTables, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's features and k-means `segment`. Features are scaled to unit variance for clustering."""
    customers = checkpoint(build_customer_features(tables))
    [stddevs] = customers.agg(*(stddev_pop(name) for name in FEATURES)).collect()
    scaled_cols = [
        col(name) / stddev
        for name, stddev in zip(FEATURES, stddevs)
        if (stddev or 0) > _MIN_SPREAD
    ]
    if not scaled_cols:
        return customers.withColumn("segment", lit(0))
    features_df = customers.select("*", to_feature_vector(scaled_cols))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active customers into five segments."""
    return segment_customers(DataFolder(spark, data_dir).bank())
