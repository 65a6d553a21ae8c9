"""Audit the merged table for dropped rows, join fan-out and amounts excluded from totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    get,
    isnull,
    lit,
    trim,
    when,
)

from tallymill.functions.dates import month_start, year_month
from tallymill.functions.money import flow_kind, total_or_zero, total
from tallymill.operators.rows import drop_incomplete, is_complete
from tallymill.operators.skew import salted_join
from tallymill.plans.merge import holder_copies, join_weighted, weighted_money_sum
from tallymill.sources.tables import BankTables, DataFolder

# Merge outcomes for a transaction, ordered by the stage that drops it. The last means it is retained.
OUTCOMES = [
    "incomplete_transaction",
    "unknown_account",
    "incomplete_account",
    "unknown_customer",
    "incomplete_customer",
    "kept",
]


def _best_outcome_by_account(tables: BankTables) -> DataFrame:
    """Return, per known account, the highest `OUTCOMES` index a complete transaction reaches via any of its rows."""
    customers = tables.customers.groupBy("customer_id").agg(
        bool_or(is_complete(tables.customers.columns)).alias("customer_is_complete")
    )
    stage = (
        when(
            ~is_complete(tables.accounts.columns), OUTCOMES.index("incomplete_account")
        )
        .when(isnull("customer_is_complete"), OUTCOMES.index("unknown_customer"))
        .when(~col("customer_is_complete"), OUTCOMES.index("incomplete_customer"))
        .otherwise(OUTCOMES.index("kept"))
    )
    accounts = salted_join(tables.accounts, customers, ["customer_id"], "left")
    return accounts.groupBy("account_id").agg(F.max(stage).alias("stage"))


def explain_row_loss(tables: BankTables) -> DataFrame:
    """Count and sum raw transactions by month and outcome. Each counts once, so the counts reconcile with the input."""
    account_id_if_complete = when(
        is_complete(tables.transactions.columns), col("account_id")
    )
    monthly_totals = tables.transactions.groupBy(
        account_id_if_complete.alias("account_id"),
        month_start("transaction_date").alias("month"),
    ).agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    outcome = when(isnull("account_id"), "incomplete_transaction").otherwise(
        coalesce(get(lit(OUTCOMES), "stage"), lit("unknown_account"))
    )
    return (
        monthly_totals.join(_best_outcome_by_account(tables), "account_id", "left")
        .groupBy(
            coalesce(year_month("month"), lit("unknown")).alias("year_month"),
            outcome.alias("outcome"),
        )
        .agg(F.sum("rows").alias("row_count"), total("amount").alias("total_amount"))
    )


def measure_fanout(tables: BankTables) -> DataFrame:
    """Compute the extra rows and amount that join fan-out adds for each affected account."""
    fanout_accounts = (
        holder_copies(tables, "customer_id")
        .groupBy("account_id")
        .agg(F.sum("copies").alias("copies"), count("*").alias("holder_count"))
        .where(col("copies") > 1)
    )
    activity = (
        drop_incomplete(tables.transactions)
        .groupBy("account_id")
        .agg(count("*").alias("transaction_count"), F.sum("amount").alias("amount"))
    )
    extra_copies = col("copies") - 1
    return fanout_accounts.join(activity, "account_id").select(
        *fanout_accounts.columns,
        "transaction_count",
        (col("transaction_count") * extra_copies).alias("extra_rows"),
        total_or_zero(col("amount") * extra_copies).alias("extra_amount"),
    )


def sum_unrecognized_types(tables: BankTables) -> DataFrame:
    """Aggregate merged rows that are neither deposit nor withdrawal by month and raw type, with any trimmed match."""
    return (
        join_weighted(tables.where(flow_kind().isNull()))
        .groupBy("year_month", "transaction_type")
        .agg(
            F.sum("copies").alias("row_count"),
            weighted_money_sum("amount").alias("total_amount"),
        )
        .withColumn("trimmed_match", flow_kind(trim("transaction_type")))
    )


def find_early_activity(tables: BankTables) -> DataFrame:
    """Aggregate merged rows dated before the customer joined, by customer and stored join date."""
    return (
        join_weighted(tables, "customer_id", "join_date")
        .where(col("transaction_date") < col("join_date"))
        .groupBy("customer_id", "join_date")
        .agg(
            F.sum("copies").alias("early_count"),
            weighted_money_sum("amount").alias("early_amount"),
            F.min("transaction_date").alias("first_date"),
        )
        .withColumn("days_early", datediff("join_date", "first_date"))
    )


def row_loss_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly count and amount of transactions dropped by cleaning and joins, by reason."""
    return explain_row_loss(DataFolder(spark, data_dir).bank())


def join_fanout_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much joint accounts and duplicate master data rows inflate the merged table."""
    return measure_fanout(DataFolder(spark, data_dir).bank())


def unrecognized_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amounts excluded from the monthly totals because their type is neither deposit nor withdrawal."""
    return sum_unrecognized_types(DataFolder(spark, data_dir).bank())


def transactions_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers with transactions dated before their join date."""
    return find_early_activity(DataFolder(spark, data_dir).bank())
