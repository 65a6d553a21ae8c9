"""Anomaly scores measuring how far a transaction deviates from its account's profile.

Profiles are counts and sums computed in one aggregation. Each transaction is scored against leave-one-out statistics,
so an outlier cannot bias its own baseline. Accounts with little history are shrunk towards the bank-wide profile.

Each score component is a surprisal in nats: the negative log-probability for weekday and direction, and the drop in
Student-t log-density from its peak for amount and date. As log-probabilities, the components are additive. Timing
combines weekday and date, so a transaction far outside its account's active period also scores highly.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    unix_date,
    var_pop,
    when,
)

from tallymill.functions.money import DEPOSIT, WITHDRAWAL, flow_kind, log_abs_amount
from tallymill.operators.rows import drop_incomplete
from tallymill.operators.skew import salted_join
from tallymill.plans.merge import get_account_holders, join_holders
from tallymill.schemas import TRANSACTIONS
from tallymill.sources.tables import BankTables, DataFolder
from tallymill.workspace import checkpoint

DIRECTIONS = (DEPOSIT, WITHDRAWAL, "reversal", "other")
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
# Numeric features: the log amount, and the date as days since the epoch.
MEASURES = ("size", "day")
ASPECTS = ("amount", "timing", "direction")

# Pseudo-count of the prior: statistics from the parent level weigh as much as this many of an account's own rows.
PRIOR_COUNT = 5
# Student-t degrees of freedom for numeric features, and a variance floor for accounts that repeat a single value.
DEGREES_OF_FREEDOM = 10
MIN_VARIANCE = 0.01


def _with_features(transactions: DataFrame) -> DataFrame:
    direction = when(col("amount") < 0, "reversal").otherwise(
        coalesce(flow_kind(), lit("other"))
    )
    weekday = lit([*WEEKDAYS])[F.weekday("transaction_date")]
    day = unix_date("transaction_date")
    return transactions.withColumns(
        {
            "size": log_abs_amount(),
            "day": day,
            "direction": direction,
            "weekday": weekday,
        }
    )


def build_account_profiles(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions into one profile per account.

    A profile holds row counts (total, by weekday and by direction), each numeric feature's sum and sum of squared
    deviations, and the sum of log amounts by direction.
    """
    log_amount = col("size")
    direction = col("direction")
    return (
        _with_features(drop_incomplete(transactions))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("rows"),
            *(F.sum(name).alias(f"sum_{name}") for name in MEASURES),
            *(
                (var_pop(name) * F.count("*")).alias(f"scatter_{name}")
                for name in MEASURES
            ),
            *(
                count_if(col("weekday") == name).alias(f"rows_{name}")
                for name in WEEKDAYS
            ),
            *(count_if(direction == name).alias(f"rows_{name}") for name in DIRECTIONS),
            *(
                F.sum(when(direction == name, log_amount).otherwise(0)).alias(
                    f"sizes_{name}"
                )
                for name in DIRECTIONS
            ),
        )
    )


def _select_by_category(feature: str, values: dict[str, Column | float]) -> Column:
    """Select the entry of `values` that matches the row's weekday or direction."""
    return coalesce(
        *(when(col(feature) == name, value) for name, value in values.items())
    )


def _categorical_surprisal(
    feature: str, categories: tuple[str, ...], bank_stats: Row
) -> Column:
    other_count = (
        _select_by_category(feature, {name: col(f"rows_{name}") for name in categories})
        - 1
    )
    prior_probability = _select_by_category(
        feature,
        {
            name: (bank_stats[f"rows_{name}"] + 1) / (bank_stats.rows + len(categories))
            for name in categories
        },
    )
    return -log(
        (other_count + PRIOR_COUNT * prior_probability)
        / (col("rows") - 1 + PRIOR_COUNT)
    )


def _leave_one_out_mean(feature: str, bank_stats: Row) -> Column:
    prior_mean = bank_stats[f"sum_{feature}"] / max(bank_stats.rows, 1)
    return (col(f"sum_{feature}") - col(feature) + prior_mean) / col("rows")


def _expected_log_amount(bank_stats: Row) -> Column:
    """Return the account's leave-one-out mean log amount for the row's direction, shrunk towards its overall one."""
    direction_count = (
        _select_by_category(
            "direction", {name: col(f"rows_{name}") for name in DIRECTIONS}
        )
        - 1
    )
    direction_sum = _select_by_category(
        "direction", {name: col(f"sizes_{name}") for name in DIRECTIONS}
    ) - col("size")
    return (direction_sum + PRIOR_COUNT * _leave_one_out_mean("size", bank_stats)) / (
        direction_count + PRIOR_COUNT
    )


def _student_t_surprisal(feature: str, expected: Column, bank_stats: Row) -> Column:
    value, count = col(feature), col("rows")
    row_contribution = (
        F.pow(value - col(f"sum_{feature}") / count, 2)
        * count
        / greatest(count - 1, lit(1))
    )
    other_sum_squares = greatest(col(f"scatter_{feature}") - row_contribution, lit(0.0))
    prior_variance = max(
        bank_stats[f"scatter_{feature}"] / max(bank_stats.rows, 1), MIN_VARIANCE
    )
    variance = (
        (other_sum_squares + PRIOR_COUNT * prior_variance)
        / (count - 1 + PRIOR_COUNT)
        * (1 + 1 / count)
    )
    return (
        log1p(F.pow(value - expected, 2) / variance / DEGREES_OF_FREEDOM)
        * (DEGREES_OF_FREEDOM + 1)
        / 2
    )


def score_transactions(tables: BankTables) -> DataFrame:
    """Return each merged row with its account's typical amount, three surprisals, their sum and the top component."""
    profiles = checkpoint(build_account_profiles(tables.transactions))
    [bank_stats] = profiles.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in profiles.columns[1:])
    ).collect()
    # Join profiles to the account holders first, so the transactions go through a single join.
    holders = get_account_holders(tables).select("customer_id", "account_id")
    holder_profiles = salted_join(
        holders, profiles, ["account_id"], sample_from=tables.accounts
    )
    features_df = _with_features(
        join_holders(tables.transactions, holder_profiles)
    ).withColumn("expected", _expected_log_amount(bank_stats))

    timing_surprisal = _categorical_surprisal(
        "weekday", WEEKDAYS, bank_stats
    ) + _student_t_surprisal("day", _leave_one_out_mean("day", bank_stats), bank_stats)
    scored_df = features_df.select(
        "customer_id",
        *TRANSACTIONS.names,
        expm1("expected").alias("typical_amount"),
        _student_t_surprisal("size", col("expected"), bank_stats).alias(
            "amount_surprise"
        ),
        timing_surprisal.alias("timing_surprise"),
        _categorical_surprisal("direction", DIRECTIONS, bank_stats).alias(
            "direction_surprise"
        ),
    )
    surprisals = {component: col(f"{component}_surprise") for component in ASPECTS}
    max_surprisal = greatest(*surprisals.values())
    reason = coalesce(
        *(
            when(surprisal == max_surprisal, component)
            for component, surprisal in surprisals.items()
        )
    )
    return scored_df.withColumns(
        {"anomaly_score": sum(surprisals.values()), "main_reason": reason}
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each merged transaction by how unusual its amount, timing and direction are for its account."""
    return score_transactions(DataFolder(spark, data_dir).bank())
