"""Imputation of missing transaction types and amounts.

Both models train only on rows dated before `holdout_start`. In addition to the incomplete rows, they score complete
rows from that date onwards, so that accuracy can be evaluated on every run.
"""

from datetime import date
from math import fsum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    exp,
    explode,
    isnull,
    lit,
    log,
    tanh,
    when,
)

from tallymill.functions.money import (
    DEPOSIT,
    WITHDRAWAL,
    flow_kind,
    log_abs_amount,
    to_cents,
)
from tallymill.models.regression import DECIMALS, fit_logistic_regression
from tallymill.operators.quantiles import exact_quantiles, build_histogram
from tallymill.operators.rows import is_complete
from tallymill.operators.skew import join_dimension
from tallymill.periods import HOLDOUT_START
from tallymill.sources.tables import DataFolder
from tallymill.workspace import checkpoint

TYPE_FEATURES = (
    "account_odds",
    "repeat_odds",
    "relative_size",
    "is_whole",
    "is_in_notes",
)
KINDS = (DEPOSIT, WITHDRAWAL, "other")
BANKNOTE_CENTS = 2000

# Shrinkage pseudo-counts: the rows an account, or a kind within it, needs to weigh as much as its parent level.
ACCOUNT_PRIOR_COUNT = 1
KIND_PRIOR_COUNT = 5

_MEDIAN = {"median": 50}


def _filter_complete_except(transactions: DataFrame, column: str) -> DataFrame:
    return transactions.where(
        is_complete(name for name in transactions.columns if name != column)
    )


def _zero_if_null(column: str) -> Column:
    return coalesce(column, lit(0))


def _type_features(
    excluded_deposits: Column, excluded_withdrawals: Column
) -> dict[str, Column]:
    """Build feature expressions for rows joined to the per-account and per-(account, amount) counts.

    Training rows are excluded from both counts (leave-one-out) to avoid label leakage.
    """

    def log_odds(scope: str) -> Column:
        deposits = _zero_if_null(f"{scope}_deposits") - excluded_deposits
        return log(
            (deposits + 1)
            / (_zero_if_null(f"{scope}_withdrawals") - excluded_withdrawals + 1)
        )

    cents = to_cents(col("amount"))
    return {
        "account_odds": log_odds("account"),
        "repeat_odds": log_odds("payment"),
        "relative_size": coalesce(
            tanh((log_abs_amount() - col("account_size")) / 4) * 4, lit(0.0)
        ),
        "is_whole": (cents % 100 == 0).cast("double"),
        "is_in_notes": (cents % BANKNOTE_CENTS == 0).cast("double"),
    }


def predict_types(
    transactions: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict `deposit_probability` for rows with a null type and for holdout deposits and withdrawals.

    Fits a logistic regression on the account's deposit odds, earlier payments of the same amount, the amount relative
    to the account's average, and whether it is a round, cash-like amount. Identical payments are aggregated into one
    training example, weighted by their count.
    """
    eligible = _filter_complete_except(transactions, "transaction_type")
    kind = flow_kind()
    is_training = col("transaction_date") < holdout_start
    payment_counts = checkpoint(
        eligible.where(is_training & kind.isNotNull())
        .groupBy("account_id", "amount")
        .agg(
            *(
                count_if(kind == name).alias(f"payment_{name}s")
                for name in (DEPOSIT, WITHDRAWAL)
            )
        )
    )
    num_payments = col("payment_deposits") + col("payment_withdrawals")
    account_stats = checkpoint(
        payment_counts.groupBy("account_id").agg(
            F.sum("payment_deposits").alias("account_deposits"),
            F.sum("payment_withdrawals").alias("account_withdrawals"),
            F.round(
                F.sum(log_abs_amount() * num_payments) / F.sum(num_payments), DECIMALS
            ).alias("account_size"),
        )
    )

    label = col("label")
    counts_by_label = create_map(
        lit(True), "payment_deposits", lit(False), "payment_withdrawals"
    )
    features = _type_features(label.cast("int"), (~label).cast("int"))
    examples = (
        join_dimension(payment_counts, account_stats, ["account_id"])
        .select("*", explode(counts_by_label).alias("label", "weight"))
        .where(col("weight") > 0)
        .withColumns(features)
    )
    probability = fit_logistic_regression(examples, TYPE_FEATURES, fallback=lit(0.5))

    to_score = eligible.where(
        isnull("transaction_type") | (~is_training & kind.isNotNull())
    )
    with_account_stats = join_dimension(to_score, account_stats, ["account_id"], "left")
    return (
        join_dimension(
            with_account_stats,
            payment_counts,
            ["account_id", "amount"],
            "left",
            sample_from=to_score,
        )
        .withColumns(_type_features(lit(0), lit(0)))
        .select(*transactions.columns, probability.alias("deposit_probability"))
    )


def estimate_amounts(
    transactions: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict `estimated_amount` for rows with a null amount and for holdout rows with a positive amount.

    The log amount is modelled as a baseline per transaction kind, plus an account effect, plus an account-by-kind
    effect. Effects shrink towards zero for small samples and are zero for unseen accounts. All terms are based on
    exact medians, which are robust to outliers such as mistyped amounts.
    """
    df = _filter_complete_except(transactions, "amount").withColumn(
        "kind", coalesce(flow_kind(), lit("other"))
    )
    is_positive = col("amount") > 0
    is_training = col("transaction_date") < holdout_start
    counts = build_histogram(
        df.where(is_positive & is_training), ["account_id", "kind"], "amount"
    )
    kind_medians = exact_quantiles(
        build_histogram(counts, ["kind"], "amount", col("weight")),
        ["kind"],
        "amount",
        _MEDIAN,
    )
    account_kind_medians = exact_quantiles(
        counts, ["account_id", "kind"], "amount", _MEDIAN
    )

    baselines = dict(kind_medians.select("kind", log("median")).collect())
    default_baseline = fsum(baselines.values()) / max(len(baselines), 1)
    baseline = _select_by_kind(
        {name: lit(baselines.get(name, default_baseline)) for name in KINDS}
    )
    residual = log("median") - baseline
    weight = col("row_count")
    kind_weights = {
        name: when(col("kind") == name, weight).otherwise(0) for name in KINDS
    }
    sums = account_kind_medians.groupBy("account_id").agg(
        F.sum(weight).alias("rows"),
        F.sum(residual * weight).alias("sum"),
        *(F.sum(kind_weights[name]).alias(f"{name}_rows") for name in KINDS),
        *(F.sum(residual * kind_weights[name]).alias(f"{name}_sum") for name in KINDS),
    )
    effects = checkpoint(
        sums.select(
            "account_id",
            *(_shrunk_effect(name).alias(f"{name}_effect") for name in KINDS),
        )
    )

    effect = _select_by_kind({name: _zero_if_null(f"{name}_effect") for name in KINDS})
    to_score = df.where(isnull("amount") | (is_positive & ~is_training))
    return join_dimension(to_score, effects, ["account_id"], "left").select(
        *transactions.columns, exp(baseline + effect).alias("estimated_amount")
    )


def _select_by_kind(values_by_kind: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values_by_kind.items())
    )


def _shrunk_effect(kind: str) -> Column:
    account_effect = col("sum") / (col("rows") + ACCOUNT_PRIOR_COUNT)
    n_rows = col(f"{kind}_rows")
    return F.round(
        account_effect
        + (col(f"{kind}_sum") - n_rows * account_effect) / (n_rows + KIND_PRIOR_COUNT),
        DECIMALS,
    )


def missing_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the deposit probability for transactions with a missing type and for the holdout set."""
    return predict_types(DataFolder(spark, data_dir).transactions())


def missing_amount_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amounts for transactions with a missing amount and for the holdout set."""
    return estimate_amounts(DataFolder(spark, data_dir).transactions())
