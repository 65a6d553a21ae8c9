"""A transaction table partitioned by month, with compaction of the small files left by daily loads."""

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod
from pyspark.sql.types import StringType

from tallymill import schemas
from tallymill.functions.dates import year_month
from tallymill.operators.rows import literal_dataframe
from tallymill.session import temporary_settings
from tallymill.sources.export import append_table, get_or_create_metadata, write_once
from tallymill.sources.filesystem import file_sizes, join_path
from tallymill.sources.tables import read_table
from tallymill.workspace import resumable_folder, list_unfinished_folders

TARGET_FILE_BYTES = 128 * 1024 * 1024
UNKNOWN_MONTH_PARTITION = "unknown"
SCHEMA = schemas.concat_schemas(
    schemas.TRANSACTIONS, schemas.schema_of(year_month=StringType())
)

# Table readers ignore folders whose names start with an underscore.
_COMPACTION_FOLDER = "_compaction"
# One open writer per month lets a task skip sorting. Spark sorts only the rows left once this limit is reached.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def append_by_month(transactions: DataFrame, table_path: str) -> None:
    """Append transactions to their month partitions. Raises if an unfinished compaction could overwrite them."""
    if list_unfinished_folders(
        transactions.sparkSession, join_path(table_path, _COMPACTION_FOLDER)
    ):
        raise RuntimeError(
            f"Finish the compaction of {table_path} before loading into it."
        )
    month = coalesce(
        year_month("transaction_date"), lit(UNKNOWN_MONTH_PARTITION)
    ).alias("year_month")
    with temporary_settings(transactions.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        append_table(
            transactions.select(*schemas.TRANSACTIONS.names, month),
            table_path,
            ["year_month"],
        )


def file_sizes_by_month(spark: SparkSession, table_path: str) -> dict[str, list[int]]:
    """Return the data file sizes in bytes, grouped by month."""
    sizes_by_month = defaultdict(list)
    for path, size in file_sizes(
        spark, join_path(table_path, "year_month=*", "[!_.]*")
    ).items():
        sizes_by_month[path.split("/")[-2].removeprefix("year_month=")].append(size)
    return sizes_by_month


def compact_months(
    spark: SparkSession, table_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact the month partitions that have more files than the target size requires, and return those months.

    The plan and a staged copy of the partitions are kept until the overwrite completes. After an interruption at any
    point, a rerun resumes that plan without losing or duplicating rows. Other partitions are not touched.
    """

    def plan_compaction() -> dict[str, int]:
        sizes_by_month = file_sizes_by_month(spark, table_path)
        target_counts = {
            month: -(-sum(sizes) // target_bytes)
            for month, sizes in sizes_by_month.items()
        }
        return {
            month: count
            for month, count in target_counts.items()
            if len(sizes_by_month[month]) > count > 0
        }

    transactions = read_table(spark, table_path, SCHEMA)
    with resumable_folder(spark, join_path(table_path, _COMPACTION_FOLDER)) as folder:
        plan = get_or_create_metadata(
            spark, join_path(folder, "plan.json"), plan_compaction
        )
        staging = join_path(folder, "rows")
        if plan:
            write_once(transactions.where(col("year_month").isin(*plan)), staging)
            writer = _repartition_by_output_file(
                read_table(spark, staging, SCHEMA), plan
            ).write
            writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
            with temporary_settings(spark, _CONCURRENT_WRITER_SETTINGS):
                writer.parquet(table_path, mode="overwrite", partitionBy="year_month")
    return sorted(plan)


def _repartition_by_output_file(
    df: DataFrame, file_counts: dict[str, int]
) -> DataFrame:
    """Repartition by a hash of source file and row index, which balances a month's files even with many duplicate rows."""
    offsets = accumulate(file_counts.values(), initial=0)
    tasks = literal_dataframe(
        df.sparkSession,
        zip(file_counts, file_counts.values(), offsets),
        "year_month string, n int, first int",
    )
    hashed_df = df.withColumn(
        "place", F.hash("_metadata.file_name", "_metadata.row_index")
    )
    task_id = col("first") + pmod("place", "n")
    return (
        hashed_df.join(broadcast(tasks), "year_month")
        .repartitionById(sum(file_counts.values()), task_id)
        .select(SCHEMA.names)
    )
