"""Row counts, column profiling and quarantining of incomplete rows for the three bank tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallymill.functions.text import concat_matching_names
from tallymill.operators.folding import count_row_occurrences
from tallymill.operators.rows import (
    drop_incomplete,
    is_complete,
    union_tables,
    union_with_source_label,
)
from tallymill.schemas import BANK_SCHEMAS
from tallymill.session import ROWS_PER_TASK
from tallymill.sources.export import (
    overwrite_table,
    require_no_input_overlap,
    require_export_paths,
)
from tallymill.sources.tables import (
    BankTables,
    DataFolder,
    load_bank,
    read_table,
    require_stored_columns,
)
from tallymill.workspace import new_folder


def _count_where(condition: Column) -> Column:
    """Sum the counts of rows matching `condition`. Expects input pre-aggregated with `count()`."""
    return coalesce(F.sum(when(condition, col("count"))), lit(0))


def count_rows(df: DataFrame) -> DataFrame:
    """Return one row with the total, complete and distinct row counts, and whether the table is non-empty."""
    counts = df.groupBy(*df.columns).count()
    return counts.agg(
        _count_where(lit(True)).alias("row_count"),
        _count_where(is_complete(df.columns)).alias("complete_rows"),
        count("*").alias("distinct_rows"),
        (count("*") > 0).alias("passed"),
    )


def _high_cardinality_columns(df: DataFrame) -> list[str]:
    """Return columns whose estimated cardinality exceeds the per-task row limit. Affects only the query plan."""
    limit = ROWS_PER_TASK.value(df.sparkSession)
    if df.count() <= limit:
        return []
    estimates = df.agg(*(approx_count_distinct(name) for name in df.columns)).first()
    return [name for name, estimate in zip(df.columns, estimates) if estimate > limit]


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, min, max and most frequent value.

    Low-cardinality columns share one scan; high-cardinality columns are counted separately in tasks of bounded size.
    Values are unpivoted into one slot column per data type to preserve native ordering, and cast to string at the end.
    """
    slots = {
        f"slot_{i}": dtype
        for i, dtype in enumerate(dict.fromkeys(field.dataType for field in df.schema))
    }

    def build_cell(name: str, expr: Column) -> Column:
        values = (
            expr if df.schema[name].dataType == dtype else lit(None).cast(dtype)
            for dtype in slots.values()
        )
        return struct(
            lit(name).alias("column_name"),
            *(value.alias(slot) for slot, value in zip(slots, values)),
        )

    def cast_to_string(value: Column) -> Column:
        return coalesce(*(value[slot].cast("string") for slot in slots))

    def count_column_values(name: str) -> DataFrame:
        value_counts = count_row_occurrences(df.select(col(name).alias("value")))
        return value_counts.select(
            build_cell(name, col("value")).alias("cell"), "count"
        ).select("cell.*", "count")

    high_cardinality_cols = _high_cardinality_columns(df)
    count_dfs = [count_column_values(name) for name in high_cardinality_cols]
    if cells := [
        build_cell(name, col(name))
        for name in df.columns
        if name not in high_cardinality_cols
    ]:
        count_dfs.append(
            df.select(inline(array(*cells))).groupBy("column_name", *slots).count()
        )
    column_spine = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    counts = union_tables([*count_dfs, column_spine])

    has_value = greatest(lit(False), *(isnotnull(slot) for slot in slots))
    value = when(has_value, struct(*slots))
    most_frequent = F.min(
        when(has_value, struct((-col("count")).alias("rarity"), *slots))
    )
    return counts.groupBy("column_name").agg(
        _count_where(~has_value).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        cast_to_string(F.min(value)).alias("min_value"),
        cast_to_string(F.max(value)).alias("max_value"),
        cast_to_string(most_frequent).alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
    )


def find_incomplete_rows(tables: BankTables) -> DataFrame:
    """Return the rows that cleaning drops from all three tables, each with the names of its null columns."""

    def get_rejected_rows(df: DataFrame) -> DataFrame:
        null_cols = concat_matching_names(
            {column: isnull(column) for column in df.columns}
        )
        return df.where(~is_complete(df.columns)).withColumn(
            "missing_columns", null_cols
        )

    rejected = union_with_source_label(
        ((name, get_rejected_rows(df)) for name, df in tables.items()), "table_name"
    )
    return rejected.select(*rejected.drop("missing_columns").columns, "missing_columns")


def quarantine_incomplete(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    clean_paths: Mapping[str, str],
    quarantine_path: str,
) -> DataFrame:
    """Split all input rows into three clean tables and a quarantine table, overwriting each. Return the quarantine."""
    require_export_paths(BANK_SCHEMAS, clean_paths)
    tables = load_bank(spark, input_paths)
    for output_path in [*clean_paths.values(), quarantine_path]:
        require_no_input_overlap(spark, input_paths.values(), output_path)
    for name, df in tables.items():
        overwrite_table(drop_incomplete(df), clean_paths[name])
    quarantine = find_incomplete_rows(tables)
    overwrite_table(quarantine, quarantine_path)
    return read_table(spark, quarantine_path, quarantine.schema)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a run that each input is non-empty and has its required columns; count the rows cleaning keeps."""
    folder = DataFolder(spark, data_dir)
    require_stored_columns(spark, folder.bank_paths())
    return union_with_source_label(
        ((name, count_rows(df)) for name, df in folder.bank().items()), "table_name"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, distinct count, range and most frequent value of every input column."""
    tables = DataFolder(spark, data_dir).bank()
    return union_with_source_label(
        ((name, profile_columns(df)) for name, df in tables.items()), "table_name"
    )


def incomplete_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the inputs into clean tables and a quarantine of incomplete rows, and return the quarantine."""
    output_folder = DataFolder(spark, new_folder(spark, "cleaned"))
    input_paths = DataFolder(spark, data_dir).bank_paths()
    return quarantine_incomplete(
        spark, input_paths, output_folder.bank_paths(), output_folder.path("quarantine")
    )
