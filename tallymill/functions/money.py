"""Exact decimal arithmetic and rules for identifying deposits and withdrawals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, when
from pyspark.sql.types import DecimalType

from tallymill.schemas import MONEY, MONEY_MEAN, MONEY_TOTAL

# The two transaction types that affect an account's net position.
DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"

FLOW_TOTALS = ("total_deposit", "total_withdrawal")


def total(amount: Column | str) -> Column:
    """Sum amounts exactly, returning 0.00 for empty or all-null input."""
    return total_or_zero(F.sum(amount))


def total_or_zero(amount: Column | str) -> Column:
    """Cast a sum to `MONEY_TOTAL`, replacing null with 0.00."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def exact_mean(amount_sum: Column, count: Column) -> Column:
    """Divide a sum by a count to six decimal places, rounding half away from zero.

    Casting the dividend to maximum precision makes Spark divide directly at scale 6, which avoids double rounding.
    """
    return (amount_sum.cast(DecimalType(38, 2)) / count).cast(MONEY_MEAN)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents. Every amount fits in a long."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount. Inverse of `to_cents`."""
    return (cents.cast(DecimalType(20, 0)) / 100).cast(MONEY)


def flow_kind(transaction_type: Column | None = None) -> Column:
    """Normalize a transaction type to `deposit`, `withdrawal` or null. Ignores ASCII case but does not trim."""
    raw_type = col("transaction_type") if transaction_type is None else transaction_type
    kind = when(raw_type.isin(DEPOSIT, WITHDRAWAL), raw_type)
    for name in (DEPOSIT, WITHDRAWAL):
        kind = kind.when(raw_type.rlike(rf"(?i)\A{name}\z"), name)
    return kind


def signed_amount() -> Column:
    """Return the amount for deposits, the negated amount for withdrawals, and 0.00 otherwise."""
    kind, amount = flow_kind(), col("amount")
    return (
        when(kind == DEPOSIT, amount)
        .when(kind == WITHDRAWAL, -amount)
        .otherwise(0)
        .cast(MONEY)
    )


def amount_if_kind(kind: str, amount: Column | None = None) -> Column:
    """Return the amount if the transaction's `flow_kind` matches `kind`, otherwise null."""
    return when(flow_kind() == kind, col("amount") if amount is None else amount)


def flow_totals(amount: Column | None = None) -> list[Column]:
    """Return aggregate expressions for total deposits and withdrawals, aliased as `FLOW_TOTALS`."""
    return [
        total(amount_if_kind(kind, amount)).alias(name)
        for kind, name in zip((DEPOSIT, WITHDRAWAL), FLOW_TOTALS)
    ]


def log_abs_amount() -> Column:
    """Return ln(1 + |amount|). Amounts are approximately normally distributed on this scale."""
    return log1p(F.abs("amount"))
