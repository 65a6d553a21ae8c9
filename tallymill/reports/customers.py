"""Customer-level reports. Each pre-aggregates transactions by account before joining to account holders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    negative,
    when,
)

from tallymill.functions.classes import DEFAULT_CUTOFFS, HIGH, Cutoffs
from tallymill.functions.dates import floor_divide, month_label, month_number
from tallymill.functions.money import (
    DEPOSIT,
    FLOW_TOTALS,
    flow_kind,
    flow_totals,
    total_or_zero,
    total,
)
from tallymill.operators.ordered import OrderedGroups
from tallymill.operators.rows import drop_incomplete, union_tables
from tallymill.operators.skew import salted_join
from tallymill.plans.merge import (
    weighted_sum,
    weighted_money_sum,
    aggregate_monthly_by_holder,
    sum_by_customer,
)
from tallymill.sources.tables import BankTables, DataFolder
from tallymill.workspace import checkpoint

INACTIVE = "none"


def summarise_customers(
    tables: BankTables, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return one row per customer. Joint accounts count in full for each holder; duplicate master rows count once."""
    activity = (
        drop_incomplete(tables.transactions)
        .groupBy("account_id")
        .agg(
            count("*").alias("transaction_count"),
            count_if(cutoffs.classify() == HIGH).alias("high_count"),
            F.max("transaction_date").alias("last_date"),
            *flow_totals(),
        )
    )
    balances = (
        drop_incomplete(tables.accounts)
        .groupBy("customer_id", "account_id")
        .agg(F.max("balance").alias("balance"))
    )
    accounts = salted_join(
        balances, activity, ["account_id"], "left", sample_from=tables.accounts
    )
    return (
        union_tables(
            [
                accounts,
                drop_incomplete(tables.customers).select("customer_id", "join_date"),
            ]
        )
        .groupBy("customer_id")
        .agg(
            F.min("join_date").alias("join_date"),
            count("account_id").alias("account_count"),
            total("balance").alias("total_balance"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("transaction_count", "high_count")
            ),
            *(total(name).alias(name) for name in FLOW_TOTALS),
            F.max("last_date").alias("last_date"),
        )
        .where(isnotnull("join_date"))
    )


def find_top_depositors(tables: BankTables, top_n: int = 10) -> DataFrame:
    """Return each month's customers up to rank `top_n` by total deposits. Ties share a rank and are all included.

    Spark also applies the rank limit before the shuffle, so a month's task reads only each upstream task's top rows.
    """
    deposits = aggregate_monthly_by_holder(
        tables.where(flow_kind() == DEPOSIT),
        F.sum("amount").alias("amount"),
        count("*").alias("rows"),
    )
    totals = deposits.groupBy("month", "customer_id").agg(
        weighted_money_sum("amount").alias("total_deposit"),
        weighted_sum("rows").alias("deposit_count"),
    )
    rank = F.rank().over(Window.partitionBy("month").orderBy(desc("total_deposit")))
    top_depositors = totals.withColumn("deposit_rank", rank).where(
        F.col("deposit_rank") <= top_n
    )
    return top_depositors.select(
        month_label("month").alias("year_month"),
        "customer_id",
        "deposit_rank",
        "total_deposit",
        "deposit_count",
    )


def rank_by_volume(tables: BankTables) -> DataFrame:
    """Compute each customer's rank, decile and running total by descending total amount. Ties share all three."""
    volumes = checkpoint(sum_by_customer(tables).select("customer_id", "volume"))
    ordered_customers = OrderedGroups.of(
        volumes.withColumn("down", negative("volume")), [], ["down"]
    )
    preceding_count = F.col("customers_before")
    return ordered_customers.running_sums(
        customers=lit(1), volume=F.col("volume")
    ).rows.select(
        "customer_id",
        "volume",
        (preceding_count + 1).alias("volume_rank"),
        (floor_divide(preceding_count * 10, F.col("customers_total")) + 1)
        .cast("int")
        .alias("decile"),
        total_or_zero("volume_through").alias("cumulative_volume"),
    )


def compute_cohort_retention(tables: BankTables) -> DataFrame:
    """Count the customers in each join-month cohort who are active 0, 1, 2, ... months later."""
    customer_cohorts = (
        drop_incomplete(tables.customers)
        .groupBy("customer_id")
        .agg(month_number(F.min("join_date")).alias("cohort"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        count("*").alias("cohort_size")
    )
    active_counts = (
        aggregate_monthly_by_holder(tables, count("*").alias("rows"))
        .select("customer_id", "month")
        .distinct()
        .join(customer_cohorts, "customer_id")
        .where(F.col("month") >= F.col("cohort"))
        .groupBy(
            "cohort", (F.col("month") - F.col("cohort")).alias("months_since_join")
        )
        .agg(count("*").alias("active_customers"))
    )
    return active_counts.join(cohort_sizes, "cohort").select(
        month_label("cohort").alias("cohort_month"),
        "months_since_join",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("active_share"),
    )


def count_class_transitions(
    tables: BankTables, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Count customers per month-over-month class transition, classifying each by their largest amount in the month."""
    monthly_max = aggregate_monthly_by_holder(tables, F.max("amount").alias("amount"))
    # Emit each monthly maximum twice: as that month's `to` value and as the next month's `from` value.
    with_offsets = monthly_max.withColumn("months_later", explode(lit([0, 1])))
    transitions = with_offsets.groupBy(
        "customer_id", (F.col("month") + F.col("months_later")).alias("month")
    ).agg(
        F.max(when(F.col("months_later") == 1, F.col("amount"))).alias("from"),
        F.max(when(F.col("months_later") == 0, F.col("amount"))).alias("to"),
    )
    class_cols = [
        when(isnull(col), INACTIVE)
        .otherwise(cutoffs.classify(col))
        .alias(f"{col}_class")
        for col in ("from", "to")
    ]
    return (
        transitions.groupBy("month", *class_cols)
        .agg(count("*").alias("customer_count"))
        .select(
            month_label("month").alias("year_month"),
            "from_class",
            "to_class",
            "customer_count",
        )
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's accounts, balance, cash flows and latest activity, including customers with none."""
    return summarise_customers(DataFolder(spark, data_dir).bank())


def top_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten customers by total deposits for each month."""
    return find_top_depositors(DataFolder(spark, data_dir).bank())


def customer_volume_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by volume, with deciles and running totals to show customer concentration."""
    return rank_by_volume(DataFolder(spark, data_dir).bank())


def join_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly active customers for each join-month cohort."""
    return compute_cohort_retention(DataFolder(spark, data_dir).bank())


def customer_class_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month customer transitions between amount classes, including to and from inactivity."""
    return count_class_transitions(DataFolder(spark, data_dir).bank())
