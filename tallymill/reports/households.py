"""Reports that avoid double counting shared accounts by aggregating per household or allocating across holders.

A household is a connected component of customers linked, directly or transitively, by shared accounts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, when

from tallymill.functions.dates import month_start, year_month
from tallymill.functions.money import FLOW_TOTALS, flow_totals, total
from tallymill.operators.components import connected_components, build_star_edges
from tallymill.operators.rows import drop_incomplete, is_complete, union_tables
from tallymill.operators.skew import salted_join
from tallymill.plans.merge import holder_copies
from tallymill.sources.tables import BankTables, DataFolder
from tallymill.workspace import checkpoint


def _account_customer_pairs(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", "customer_id").where(
        is_complete(["account_id", "customer_id"])
    )


def _first_holders(accounts: DataFrame) -> DataFrame:
    """Return the lowest customer ID per account. All holders share a household, so one can represent the account."""
    return (
        _account_customer_pairs(accounts)
        .groupBy("account_id")
        .agg(F.min("customer_id").alias("customer_id"))
    )


def _customer_components(accounts: DataFrame) -> DataFrame:
    """Map customers to the lowest customer ID in their household (`component`). That lowest ID has no row itself."""
    components = connected_components(
        build_star_edges(
            _account_customer_pairs(accounts), ["account_id"], "customer_id"
        )
    )
    return components.withColumnRenamed("node", "customer_id")


def group_households(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer in either table with their household's ID (its lowest customer ID) and size."""
    customer_refs = union_tables(
        [
            customers.select("customer_id"),
            accounts.select("customer_id"),
            _first_holders(accounts),
            _customer_components(accounts),
        ]
    )
    members = checkpoint(
        customer_refs.where(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            coalesce(F.min("component"), "customer_id").alias("household_id"),
            count("account_id").alias("accounts"),
        )
    )
    household_sizes = members.groupBy("household_id").agg(
        count("*").alias("member_count"), F.sum("accounts").alias("account_count")
    )
    return salted_join(members, household_sizes, ["household_id"]).select(
        "customer_id", "household_id", "member_count", "account_count"
    )


def sum_household_flows(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate by household and month, counting each complete transaction once if its account has a holder."""
    components = _customer_components(accounts)
    owners = salted_join(
        _first_holders(accounts),
        components,
        ["customer_id"],
        "left",
        sample_from=accounts,
    )
    return (
        drop_incomplete(transactions)
        .groupBy("account_id", month_start("transaction_date").alias("month"))
        .agg(count("*").alias("rows"), *flow_totals())
        .join(owners, "account_id")
        .groupBy(
            coalesce("component", "customer_id").alias("household_id"),
            year_month("month").alias("year_month"),
        )
        .agg(
            count("*").alias("active_accounts"),
            F.sum("rows").alias("transaction_count"),
            *(total(name).alias(name) for name in FLOW_TOTALS),
        )
    )


def allocate_flows(tables: BankTables) -> DataFrame:
    """Split each account's flows equally among its holders and sum the shares per customer.

    Remainder cents go to the holder with the lowest ID, so the shares add up to the account totals.
    """
    holdings = checkpoint(holder_copies(tables, "customer_id").drop("copies"))
    holders = holdings.groupBy("account_id").agg(
        count("*").alias("holders"), F.min("customer_id").alias("first")
    )
    flows = (
        drop_incomplete(tables.transactions).groupBy("account_id").agg(*flow_totals())
    )

    def holder_share(name: str) -> Column:
        remainder = col(name) * 100 % col("holders") / 100
        base_share = (col(name) - remainder) / col("holders")
        return base_share + when(
            col("customer_id") == col("first"), remainder
        ).otherwise(0)

    return (
        salted_join(holdings, flows.join(holders, "account_id"), ["account_id"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_accounts"),
            count_if(col("holders") > 1).alias("shared_accounts"),
            *(total(holder_share(name)).alias(name) for name in FLOW_TOTALS),
        )
    )


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by shared accounts into households, so shared funds can be reported once."""
    folder = DataFolder(spark, data_dir)
    return group_households(folder.accounts(), folder.customers())


def household_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly deposits and withdrawals per household, counting shared accounts once."""
    folder = DataFolder(spark, data_dir)
    return sum_household_flows(folder.transactions(), folder.accounts())


def apportioned_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deposits and withdrawals per customer, splitting shared accounts to the cent to avoid double counting."""
    return allocate_flows(DataFolder(spark, data_dir).bank())
