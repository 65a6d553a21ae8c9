"""Test helpers for building small tables, comparing results with DuckDB and inspecting query plans."""

import re
from collections import Counter
from configparser import ConfigParser
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill import schemas
from tallymill.session import MIN_HOT_KEY_ROWS, ROWS_PER_TASK
from tallymill.sources.tables import BankTables
from tallymill.sql_definitions import load_sql, with_shared_ctes

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_HOT_KEY_THRESHOLD = {MIN_HOT_KEY_ROWS.key: "100"}
SMALL_TASKS = {ROWS_PER_TASK.key: "100"}
NON_UTC_TIMEZONE = {"spark.sql.session.timeZone": "America/Los_Angeles"}

_STRING_PARSERS = {
    "date": date.fromisoformat,
    "decimal": Decimal,
    "timestamp": lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from rows. Dates, timestamps and decimals may be given as strings."""

    def parse(field, value):
        parser = _STRING_PARSERS.get(field.dataType.typeName())
        return parser(value) if parser and isinstance(value, str) else value

    records = [
        {
            field.name: parse(field, value)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def bank(spark, transactions, accounts, customers):
    tables = (transactions, accounts, customers)
    return BankTables(
        *(
            make_dataframe(spark, schema, rows)
            for schema, rows in zip(schemas.BANK_SCHEMAS.values(), tables)
        )
    )


def write_data_folder(folder, **tables):
    """Write every input table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in schemas.INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def write_csv_files(data_dir, table_name, folder):
    """Write a table's archived CSV export lines unchanged to `folder`, using the original file names."""
    folder.mkdir()
    lines = (
        pq.read_table(f"{data_dir}/{table_name}_csv.parquet")
        .to_pandas()
        .sort_values("line_no")
    )
    for file_name, file_lines in lines.groupby("file_name"):
        (folder / file_name).write_text("\n".join(file_lines.line_text) + "\n")
    return str(folder)


def texts(result):
    """Collect a DataFrame's rows as a sorted list of space-separated strings."""
    return sorted(" ".join(str(value) for value in row) for row in result.collect())


def sql(data_dir, statement, **dataframes):
    """Run DuckDB SQL over a data folder, the library's shared CTEs and any named Spark DataFrames."""
    return run_duckdb_sql(data_dir, with_shared_ctes(statement), **dataframes)


def run_duckdb_sql(data_dir, statement, **dataframes):
    with duckdb.connect() as connection:
        for name in schemas.INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()


def to_row_multiset(table):
    """Return a Counter of an Arrow table's rows, with timestamps normalized to naive UTC."""
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return Counter(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(result, expected):
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    surplus = to_row_multiset(actual) - to_row_multiset(expected)
    missing = to_row_multiset(expected) - to_row_multiset(actual)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus.most_common(3)}, missing: {missing.most_common(3)}"


def assert_declared_columns(name, result):
    config = ConfigParser()
    config.read(Path(__file__).with_name("result_columns.ini"))
    assert [":".join(column) for column in result.dtypes] == config["columns"][
        name
    ].split()


def assert_matches_sql(query, data_dir, result):
    """Assert that `result` matches the output of the query's reference SQL, which must be non-empty."""
    expected = run_duckdb_sql(data_dir, load_sql(query))
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


def get_file_mtimes(folder, pattern="*"):
    """Return the modification time in nanoseconds of each matching file under `folder`, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob(pattern)
        if path.is_file()
    }


def compute_roc_auc(scores, labels):
    """Compute ROC AUC from pandas Series of scores and boolean labels. Tied pairs count as 0.5."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def get_formatted_plan(result):
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(*plans):
    """Return the set of input columns for each shuffle in the given formatted plans."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def get_scanned_columns(*plans):
    """Return the set of columns read by each Parquet scan in the given formatted plans."""
    outputs = re.findall(r"\) Scan parquet.*\nOutput \[\d+\]: (.*)", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in outputs]


def get_explicit_partition_counts(plan):
    """Return the partition count of each shuffle by key that sets one instead of using the session default."""
    return [int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]
