"""Load stored tables with their declared schemas."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from tallymill import schemas
from tallymill.operators.checks import require_columns
from tallymill.operators.rows import union_tables
from tallymill.sources.filesystem import join_path

# Maps each table name to a single path or a list of paths.
TablePaths = Mapping[str, str | list[str]]


class TableLoadError(Exception):
    """Raised when a table exists but Spark cannot plan a scan of it."""


@dataclass(frozen=True)
class BankTables:
    """Transactions, accounts and customers, each validated to be present and to have its declared columns."""

    transactions: DataFrame | None = None
    accounts: DataFrame | None = None
    customers: DataFrame | None = None

    def __post_init__(self) -> None:
        for name, table in self.items():
            if table is None:
                raise ValueError(f'DataFrame "{name}" is missing.')
            require_columns(table, schemas.BANK_SCHEMAS[name].names, name)

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        """Iterate over (name, table) pairs in processing order."""
        return ((name, getattr(self, name)) for name in schemas.BANK_SCHEMAS)

    def where(self, condition: Column) -> "BankTables":
        """Return a copy with the transactions filtered by `condition`."""
        return replace(self, transactions=self.transactions.where(condition))


def read_table(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    table_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files with an explicit schema.

    Parquet columns are matched by name: declared columns missing from a file read as null, and undeclared columns are
    dropped. A stored type that is incompatible with the declared type fails when the scan runs.
    """
    reader = spark.read.format(table_format).options(**options)
    try:
        if table_format == "delta":
            # Delta stores the schema in its transaction log and rejects a user-specified one.
            return reader.load(paths).to(schema)
        return reader.schema(schema).load(paths)
    except PySparkException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"File not found: {error.getMessageParameters()['path']}"
            ) from error
        raise TableLoadError(f"Cannot load {paths}: {error}") from error


def get_input_path(paths: Mapping[str, str], name: str) -> str:
    """Return the path of a named input, or raise `ValueError` if none is specified."""
    if not paths.get(name):
        raise ValueError(f'Data path for "{name}" is not specified.')
    return str(paths[name])


def get_input_paths(paths: TablePaths, name: str) -> list[str]:
    """Return the paths of an input given as one path or a list, validating each with `get_input_path`."""
    value = paths.get(name)
    return [
        get_input_path({name: path}, name)
        for path in (value if value and isinstance(value, list) else [value])
    ]


def load_bank(
    spark: SparkSession, paths: TablePaths, transactions: DataFrame | None = None
) -> BankTables:
    """Load the bank's Parquet tables from `paths`. If `transactions` is provided, it is used instead of being loaded."""

    def load_table(name: str) -> DataFrame:
        return union_tables(
            read_table(spark, path, schemas.BANK_SCHEMAS[name])
            for path in get_input_paths(paths, name)
        )

    transactions = load_table("transactions") if transactions is None else transactions
    return BankTables(transactions, load_table("accounts"), load_table("customers"))


def require_stored_columns(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Raise an error listing all declared columns missing from the bank tables' files. A scan would read them as null."""
    missing_columns = {}
    for name, table in load_bank(spark, paths).items():
        if table.inputFiles():
            stored_columns = spark.read.parquet(
                get_input_path(paths, name), mergeSchema=True
            ).columns
            missing_columns[name] = [
                column
                for column in table.columns
                if column not in map(str.lower, stored_columns)
            ]
    if errors := [
        f'{columns} (in "{name}")'
        for name, columns in missing_columns.items()
        if columns
    ]:
        raise ValueError(f"DataFrame is missing required columns: {', '.join(errors)}")


def load_mixed_schema_transactions(
    spark: SparkSession, paths: Mapping[str, str]
) -> DataFrame:
    """Read the named transaction tables in one scan, whether or not their files have a `received_at` column."""
    schema = schemas.concat_schemas(
        schemas.TRANSACTIONS, schemas.schema_of(received_at=TimestampType())
    )
    return read_table(spark, [get_input_path(paths, name) for name in paths], schema)


@dataclass(frozen=True)
class DataFolder:
    """A folder that holds each input as `NAME.parquet`, which may be one file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def paths(self) -> list[str]:
        return [self.path(name) for name in schemas.INPUT_SCHEMAS]

    def bank_paths(self) -> dict[str, str]:
        return {name: self.path(f"bank_{name}") for name in schemas.BANK_SCHEMAS}

    def bank(self) -> BankTables:
        return load_bank(self.spark, self.bank_paths())

    def transactions(self) -> DataFrame:
        return self.table("bank_transactions")

    def accounts(self) -> DataFrame:
        return self.table("bank_accounts")

    def customers(self) -> DataFrame:
        return self.table("bank_customers")

    def feed(self) -> DataFrame:
        return self.table("transaction_feed")

    def account_changes(self) -> DataFrame:
        return self.table("account_changes")

    def csv_lines(self, table_name: str) -> DataFrame:
        """Read the archived lines of a bank table's CSV export."""
        return self.table(f"{table_name}_csv")

    def table(self, name: str) -> DataFrame:
        """Read an input table by its name in `schemas.INPUT_SCHEMAS`."""
        return read_table(self.spark, self.path(name), schemas.INPUT_SCHEMAS[name])


def parquet_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored transactions and feed messages together with one explicit schema."""
    inputs = DataFolder(spark, data_dir)
    return load_mixed_schema_transactions(
        spark,
        {name: inputs.path(name) for name in ("bank_transactions", "transaction_feed")},
    )
