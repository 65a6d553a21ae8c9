"""Classification of amounts as low, medium or high."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

LOW, MEDIUM, HIGH = "low", "medium", "high"
AMOUNT_CLASSES = (LOW, MEDIUM, HIGH)


def amount_class(amount: Column, medium_from: Column, high_above: Column) -> Column:
    """Classify an amount. Amounts equal to either cutoff are medium, and null amounts are low."""
    return (
        when(amount > high_above, HIGH)
        .when(amount >= medium_from, MEDIUM)
        .otherwise(LOW)
    )


@dataclass(frozen=True)
class Cutoffs:
    """Thresholds that separate the amount classes."""

    medium_from: Decimal | int = 500
    high_above: Decimal | int = 1000

    def __post_init__(self) -> None:
        if self.medium_from > self.high_above:
            raise ValueError(
                f"medium_from ({self.medium_from}) exceeds high_above ({self.high_above})."
            )

    def classify(self, column: str = "amount") -> Column:
        """Classify an amount column using these cutoffs."""
        return amount_class(col(column), lit(self.medium_from), lit(self.high_above))


DEFAULT_CUTOFFS = Cutoffs()
