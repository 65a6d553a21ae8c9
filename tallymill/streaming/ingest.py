"""Streaming ingestion jobs: load CSV files into a typed table and deduplicate the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from tallymill import schemas
from tallymill.operators.rows import drop_incomplete, union_tables
from tallymill.operators.skew import get_split_count
from tallymill.sources.csv_files import (
    TEXT_LINES,
    stage_hidden_files,
    find_hidden_files,
    parse_files,
    restore_files,
)
from tallymill.sources.filesystem import join_path, make_folder
from tallymill.sources.tables import DataFolder
from tallymill.streaming.runtime import (
    StreamingTable,
    StreamTarget,
    files_per_replay_batch,
    read_stream,
    replayed,
)
from tallymill.workspace import scratch_folder


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    target: StreamTarget,
    schema: StructType = schemas.TRANSACTIONS,
    files_per_batch: int | None = None,
) -> StreamingTable:
    """Ingest each CSV file in or below `landing_dir` exactly once, appending its rows with the source file name.

    A running stream ignores files whose names start with an underscore. They are picked up when the job next starts.
    """
    staging_dir = make_folder(spark, join_path(target.folder, "exposed"))
    stage_hidden_files(spark, find_hidden_files(spark, landing_dir), staging_dir)
    sources = (
        read_stream(
            spark,
            folder,
            TEXT_LINES,
            files_per_batch,
            "text",
            recursiveFileLookup="true",
        )
        for folder in (landing_dir, staging_dir)
    )
    return target.append(union_tables(parse_files(lines, schema) for lines in sources))


def start_deduplication(feed: DataFrame, target: StreamTarget) -> StreamingTable:
    """Append each distinct complete transaction message once, no matter how far apart its duplicates arrive.

    The first stage deduplicates on a salted key, so a heavily duplicated message cannot overload a single task. Only
    the second stage determines which messages are new, so the number of salt buckets can change between runs.
    """
    salt = pmod(F.hash("delivery_id"), get_split_count(feed.sparkSession)).alias("lane")
    partially_deduplicated = (
        drop_incomplete(feed).select(*schemas.TRANSACTIONS.names, salt).dropDuplicates()
    )
    return target.append(
        partially_deduplicated.drop("lane").dropDuplicates(), large_state=True
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction CSV files into a typed table and return it."""
    with scratch_folder(spark, "exports") as folder:
        landing_dir = join_path(folder, "landing")
        target = StreamTarget.fresh(spark, "csv-ingest")
        files = restore_files(
            DataFolder(spark, data_dir).csv_lines("transactions"), landing_dir
        )
        return start_csv_ingest(
            spark, landing_dir, target, files_per_batch=files_per_replay_batch(files)
        ).finish()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return its complete messages, deduplicated."""
    with replayed(DataFolder(spark, data_dir), "transaction_feed") as feed:
        return start_deduplication(
            feed, StreamTarget.fresh(spark, "distinct-messages")
        ).finish()
