"""Explicit schemas for the inputs and reports. The library never uses schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
MONEY_MEAN = DecimalType(22, 6)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


def date_columns(schema: StructType) -> list[str]:
    """Return the names of the `DateType` columns."""
    return [field.name for field in schema if isinstance(field.dataType, DateType)]


TRANSACTIONS = schema_of(
    transaction_id=StringType(),
    account_id=StringType(),
    transaction_date=DateType(),
    amount=MONEY,
    transaction_type=StringType(),
)
ACCOUNTS = schema_of(
    account_id=StringType(),
    customer_id=StringType(),
    account_type=StringType(),
    balance=MONEY,
)
CUSTOMERS = schema_of(
    customer_id=StringType(), customer_name=StringType(), join_date=DateType()
)

# The three bank tables in processing order. The first column of each is its ID.
BANK_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "accounts": ACCOUNTS,
    "customers": CUSTOMERS,
}

DELIVERY = schema_of(delivery_id=LongType(), received_at=TimestampType())
FEED = concat_schemas(DELIVERY, TRANSACTIONS)
ACCOUNT_CHANGES = concat_schemas(
    schema_of(
        change_id=LongType(), changed_at=TimestampType(), change_kind=StringType()
    ),
    ACCOUNTS,
)
CSV_LINES = schema_of(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

# Schemas of all tables that a data folder can contain.
INPUT_SCHEMAS = {
    **{f"bank_{name}": schema for name, schema in BANK_SCHEMAS.items()},
    **{f"{name}_csv": CSV_LINES for name in BANK_SCHEMAS},
    "transaction_feed": FEED,
    "account_changes": ACCOUNT_CHANGES,
}

CLASSIFIED = schema_of(
    customer_id=StringType(),
    account_id=StringType(),
    transaction_id=StringType(),
    transaction_date=TimestampType(),
    amount=MONEY,
    transaction_type=StringType(),
    year_month=StringType(),
    account_type=StringType(),
    balance=MONEY,
    customer_name=StringType(),
    join_date=TimestampType(),
    classification=StringType(),
)

# The batch job's six reports, in write order.
REPORT_SCHEMAS = {
    "total_deposits_withdrawals": schema_of(
        account_id=StringType(),
        year_month=StringType(),
        total_deposit=MONEY_TOTAL,
        total_withdrawal=MONEY_TOTAL,
    ),
    "total_balance_by_account_type": schema_of(
        account_type=StringType(), year_month=StringType(), total_balance=MONEY_TOTAL
    ),
    "avg_transaction_per_customer": schema_of(
        customer_id=StringType(), avg_transaction_amount=MONEY_MEAN
    ),
    "classified_data": CLASSIFIED,
    "weekly_aggregates": schema_of(
        classification=StringType(),
        week_number=IntegerType(),
        transaction_count=LongType(),
    ),
    "largest_transactions": CLASSIFIED,
}
