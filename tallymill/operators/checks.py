"""Input validation checks that fail a job before it writes any output."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise a ValueError listing any missing required columns. Does not trigger a Spark job."""
    existing_cols = set(df.columns)
    missing_cols = [column for column in required_cols if column not in existing_cols]
    if missing_cols:
        raise ValueError(
            f'DataFrame is missing required columns: {missing_cols} (in "{table_name}")'
        )


def require_rows(tables: Iterable[tuple[str, DataFrame]]) -> None:
    """Raise a ValueError naming the first empty table, if any."""
    for table_name, df in tables:
        if df.isEmpty():
            raise ValueError(f'DataFrame "{table_name}" is empty.')
