"""Dormancy prediction: which accounts will have no transactions in a quarter.

The model is trained on point-in-time snapshots at the start of every earlier quarter with transactions, where the
outcome is known, and is then applied at the start of the target quarter. No data from the target quarter leaks into
the prediction.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exp,
    explode,
    floor,
    lead,
    lit,
    log1p,
    months_between,
    pmod,
    struct,
    zeroifnull,
)

from tallymill.models.regression import fit_logistic_regression
from tallymill.operators.rows import drop_incomplete
from tallymill.periods import HOLDOUT_START
from tallymill.sources.tables import DataFolder
from tallymill.workspace import checkpoint

RECENT_MONTHS = (1, 3, 12)

_MONTH_DAYS = 30
_QUARTER_DAYS = 91


def _aggregate_quarterly_activity(
    transactions: DataFrame, quarter_start: date
) -> DataFrame:
    """Aggregate transactions by account and `quarter`, which is 0 for the target quarter and negative before it."""
    day = col("transaction_date")
    month_offset = floor(months_between(day, lit(quarter_start)))
    return (
        drop_incomplete(transactions)
        .where(day < add_months(lit(quarter_start), 3))
        .groupBy("account_id", floor(month_offset / 3).cast("int").alias("quarter"))
        .agg(
            count("*").alias("own_rows"),
            count_if(pmod(month_offset, 3) == 2).alias("closing_rows"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )


def _build_quarterly_snapshots(activity: DataFrame, quarter_start: date) -> DataFrame:
    """Snapshot each account's history at the start of each `asked` quarter, and label whether it was dormant in it.

    The number of calendar quarters bounds both the collected list and the size of each account's window partition.
    """
    quarters = sorted(
        {
            0,
            *(
                quarter
                for (quarter,) in activity.select("quarter").distinct().collect()
            ),
        }
    )
    account_window = Window.partitionBy("account_id").orderBy("quarter")
    quarter = col("quarter")
    snapshot_quarter = col("asked")
    history = activity.withColumns(
        {
            "first_day": F.min("first_day").over(account_window),
            "rows": F.sum("own_rows").over(account_window),
            "year": collect_list(struct("quarter", "own_rows")).over(
                account_window.rangeBetween(-3, 0)
            ),
            "next_used": lead("quarter").over(account_window),
        }
    )
    quarters_to_fill = F.filter(
        lit(quarters), lambda q: (q > quarter) & (q <= zeroifnull("next_used"))
    )
    snapshot_date = add_months(lit(quarter_start), 3 * snapshot_quarter)
    is_previous_quarter = (snapshot_quarter == quarter + 1).cast("long")
    trailing_year_counts = F.filter(
        "year", lambda entry: entry["quarter"] >= snapshot_quarter - 4
    )["own_rows"]
    return history.withColumn("asked", explode(quarters_to_fill)).select(
        "account_id",
        "asked",
        "rows",
        datediff(snapshot_date, "last_day").alias("idle_days"),
        datediff(snapshot_date, "first_day").alias("known_days"),
        (is_previous_quarter * col("closing_rows")).alias("rows_1"),
        (is_previous_quarter * col("own_rows")).alias("rows_3"),
        aggregate(
            trailing_year_counts, lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("rows_12"),
        (~snapshot_quarter.eqNullSafe(col("next_used"))).alias("went_quiet"),
    )


def _build_features() -> dict[str, Column]:
    idle_days = col("idle_days")
    daily_rate = col("rows") / (col("known_days") - idle_days + _MONTH_DAYS)
    return {
        "log_idle": log1p(idle_days),
        "log_missed": log1p(daily_rate * idle_days),
        "quiet_by_chance": exp(-daily_rate * _QUARTER_DAYS),
        **{f"log_rows_{months}": log1p(f"rows_{months}") for months in RECENT_MONTHS},
    }


def predict_dormancy(
    transactions: DataFrame, quarter_start: date = HOLDOUT_START
) -> DataFrame:
    """Return the dormancy probability and actual outcome in the target quarter for each previously active account."""
    features = _build_features()
    snapshots = _build_quarterly_snapshots(
        checkpoint(_aggregate_quarterly_activity(transactions, quarter_start)),
        quarter_start,
    ).withColumns(features)

    training_df = snapshots.where(col("asked") < 0).withColumns(
        {"label": col("went_quiet"), "weight": lit(1)}
    )
    recency_baseline = col("idle_days") / (col("idle_days") + _QUARTER_DAYS)
    probability = fit_logistic_regression(
        training_df, [*features], fallback=recency_baseline
    )
    return snapshots.where(col("asked") == 0).select(
        "account_id", "idle_days", "went_quiet", probability.alias("quiet_probability")
    )


def dormancy_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's probability of having no transactions in the holdout quarter, with the actual outcome."""
    return predict_dormancy(DataFolder(spark, data_dir).transactions())
