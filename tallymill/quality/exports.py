"""Validate a CSV export before it overwrites data: detect malformed lines and reconcile it with other sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_and,
    bool_or,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import DateType, DecimalType, StringType, StructType

from tallymill import schemas
from tallymill.functions.text import ascii_lower
from tallymill.incremental.messages import get_latest_messages
from tallymill.operators.rows import drop_incomplete, union_with_source_label
from tallymill.sources.csv_files import (
    filter_data_lines,
    field_count,
    is_malformed,
    parse_archive,
    parse_line,
)
from tallymill.sources.tables import DataFolder

PARSE_ERRORS_BY_TYPE = {DateType: "bad_date", DecimalType: "bad_money"}


def find_malformed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per archived line and parse error that conversion would silently ignore.

    Valid lines are parsed once. Only malformed lines are parsed again to identify the cause.
    """
    string_schema = schemas.schema_of(**{name: StringType() for name in schema.names})
    parse_results = struct(
        field_count().alias("fields"),
        parse_line(string_schema).alias("written"),
        parse_line(schema).alias("typed"),
    )
    checks = [
        when(col("fields") < len(schema), "too_few_fields"),
        when(col("fields") > len(schema), "too_many_fields"),
    ]
    for field in schema:
        if error_code := PARSE_ERRORS_BY_TYPE.get(type(field.dataType)):
            checks.append(
                when(
                    isnotnull(f"written.{field.name}") & isnull(f"typed.{field.name}"),
                    error_code,
                )
            )
    errors = explode(array_distinct(array_compact(array(*checks))))
    parsed = (
        filter_data_lines(lines)
        .where(is_malformed(schema))
        .select("*", inline(array(parse_results)))
    )
    return parsed.select("file_name", "line_no", errors.alias("problem"), "line_text")


def diff_accounts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the accounts whose sets of distinct rows differ between two snapshots."""
    combined = union_with_source_label([("old", old), ("new", new)], "side").where(
        isnotnull("account_id")
    )
    versions = combined.groupBy(*old.columns).agg(
        *(bool_or(col("side") == s).alias(s) for s in ("old", "new"))
    )
    accounts = versions.groupBy("account_id").agg(
        bool_and(col("old") & col("new")).alias("unchanged"),
        count_if("old").alias("old_rows"),
        count_if("new").alias("new_rows"),
        F.max(when(col("old"), col("balance"))).alias("old_balance"),
        F.max(when(col("new"), col("balance"))).alias("new_balance"),
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return accounts.where(~col("unchanged")).select(
        "account_id",
        change_type.alias("difference"),
        "old_rows",
        "new_rows",
        "old_balance",
        "new_balance",
    )


def reconcile_feed(feed: DataFrame, export: DataFrame) -> DataFrame:
    """Return transaction ids that exist in only one source, or whose latest message matches no exported row."""
    columns = schemas.TRANSACTIONS.names
    combined = union_with_source_label(
        [
            ("feed", get_latest_messages(feed).select(*columns)),
            ("export", drop_incomplete(export).select(*columns)),
        ],
        "side",
    )
    # Grouping by all columns matches identical versions of a transaction without joining the sources.
    versions = (
        combined.withColumn("transaction_type", ascii_lower("transaction_type"))
        .groupBy(*columns)
        .agg(*(bool_or(col("side") == side).alias(side) for side in ("feed", "export")))
    )
    transactions = versions.groupBy("transaction_id").agg(
        bool_or(col("feed") & col("export")).alias("agreed"),
        F.max(when(col("feed"), col("amount"))).alias("feed_amount"),
        F.max(when(col("export"), col("amount"))).alias("export_amount"),
    )
    mismatch_type = (
        when(isnull("export_amount"), "only_feed")
        .when(isnull("feed_amount"), "only_export")
        .otherwise("differs")
    )
    return transactions.where(~col("agreed")).select(
        "transaction_id", mismatch_type.alias("problem"), "feed_amount", "export_amount"
    )


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV lines that conversion would silently corrupt, with file name, line number and error."""
    folder = DataFolder(spark, data_dir)
    malformed_by_table = (
        (name, find_malformed_lines(folder.csv_lines(name), schema))
        for name, schema in schemas.BANK_SCHEMAS.items()
    )
    return union_with_source_label(malformed_by_table, "table_name")


def account_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accounts that a new export would add, remove or change in the stored table."""
    folder = DataFolder(spark, data_dir)
    return diff_accounts(
        folder.accounts(), parse_archive(folder.csv_lines("accounts"), schemas.ACCOUNTS)
    )


def feed_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions that differ between the live feed and the CSV export for the same period."""
    folder = DataFolder(spark, data_dir)
    return reconcile_feed(
        folder.feed(),
        parse_archive(folder.csv_lines("transactions"), schemas.TRANSACTIONS),
    )
