"""Shared streaming utilities: sources, sinks, and replay of stored tables."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallymill.operators.rows import empty_dataframe
from tallymill.session import temporary_settings
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import DataFolder, read_table
from tallymill.sources.upsert_table import UpsertTable
from tallymill.workspace import new_folder, scratch_folder

# State is unbounded without a watermark, so store it on disk in RocksDB and use changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table. Raises if the query failed."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


@dataclass(frozen=True)
class StreamTarget:
    """A job's sink location and trigger. `folder` holds the output and checkpoint; reusing it resumes the job.

    With an `interval` such as "1 minute", the job runs indefinitely. Otherwise it processes available data and stops.
    """

    folder: str
    interval: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamTarget":
        """Create a target with a unique path in the shared folder."""
        return cls(new_folder(spark, label))

    @property
    def output(self) -> str:
        return join_path(self.folder, "output")

    def append(self, df: DataFrame, large_state: bool = False) -> StreamingTable:
        """Append to a Parquet table. The sink's metadata log excludes files from uncommitted micro-batches."""
        query = self._start(
            df,
            df.writeStream.format("parquet").option("path", self.output),
            large_state,
        )
        return StreamingTable(
            query, lambda: read_table(df.sparkSession, self.output, df.schema)
        )

    def replace(self, agg_df: DataFrame) -> StreamingTable:
        """Write a new table version after each micro-batch. Use only for aggregations with a bounded number of groups.

        Readers switch versions only after a write completes, so they never see a truncated or partially written table.
        """
        table = UpsertTable(
            self.output, [], empty_dataframe(agg_df.sparkSession, agg_df.schema)
        )
        return StreamingTable(
            self.for_each_batch(
                agg_df, lambda batch_df, _: table.replace(batch_df), "complete"
            ),
            table.read,
        )

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its batch ID. The last batch may be reprocessed after a restart."""
        return self._start(
            df, df.writeStream.outputMode(mode).foreachBatch(handler), large_state
        )

    def _start(
        self, df: DataFrame, writer: DataStreamWriter, large_state: bool
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        ).trigger(**trigger)
        # A query copies the session config when it starts.
        with temporary_settings(
            df.sparkSession, LARGE_STATE_SETTINGS if large_state else {}
        ):
            return writer.start()


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files arriving in `folder` as a stream with an explicit schema."""
    # By default, Spark ignores files more than a week older than the newest one, which would drop late-arriving files.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(maxFileAge="36500d", **options)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def files_per_replay_batch(file_count: int) -> int:
    """Return the number of files per trigger needed to finish in about `REPLAY_BATCHES` micro-batches."""
    return max(1, math.ceil(file_count / REPLAY_BATCHES))


@contextmanager
def replayed(data: DataFolder, name: str) -> Iterator[DataFrame]:
    """Replay a stored table as a stream of several micro-batches, to backfill a job's output from archived input.

    Files are read in place. A table with fewer files than batches is first split into smaller temporary files.
    """
    source_df = data.table(name)

    def read_replay_stream(folder: str) -> DataFrame:
        files = read_table(data.spark, folder, source_df.schema).inputFiles()
        return read_stream(
            data.spark, folder, source_df.schema, files_per_replay_batch(len(files))
        )

    if len(source_df.inputFiles()) >= REPLAY_BATCHES:
        yield read_replay_stream(data.path(name))
        return
    with scratch_folder(data.spark, "replay") as folder:
        staging_path = join_path(folder, "pieces")
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / REPLAY_BATCHES)
        ).parquet(staging_path)
        yield read_replay_stream(staging_path)
