"""Batch job progress tracking: per-stage logging and a persistent journal of all runs."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType

from tallymill.operators.rows import literal_dataframe
from tallymill.schemas import concat_schemas, schema_of
from tallymill.sources.export import append_table
from tallymill.sources.filesystem import glob, join_path
from tallymill.sources.tables import read_table

log = logging.getLogger(__name__)

_ENTRY_SCHEMA = schema_of(
    stage=StringType(),
    status=StringType(),
    row_count=LongType(),
    table_format=StringType(),
    error=StringType(),
)


@dataclass
class Stage:
    """A running stage. `count_rows` returns its output row count and is called only when journaling is enabled."""

    count_rows: Callable[[], int] = int


class ProgressTracker:
    """Track one run. If a `journal` folder is given, append each stage to it under the next run number."""

    def __init__(self, spark: SparkSession, journal: str | None = None) -> None:
        self._spark = spark
        self._entries = None
        if journal is not None:
            run_numbers = [
                int(path.rpartition("=")[2])
                for path in glob(spark, join_path(journal, "run_no=*"))
            ]
            self._entries = join_path(
                journal, f"run_no={max(run_numbers, default=0) + 1}"
            )

    @contextmanager
    def stage(self, name: str, table_format: str | None = None) -> Iterator[Stage]:
        """Log the start and end of a stage. Failures are recorded and re-raised."""
        log.info('Stage "%s" started.', name)
        stage = Stage()
        try:
            yield stage
            row_count = stage.count_rows() if self._entries else None
        except Exception as error:
            log.error('Stage "%s" failed.', name)
            self._record(
                name, "failed", None, table_format, f"{type(error).__name__}: {error}"
            )
            raise
        log.info('Stage "%s" completed.', name)
        self._record(name, "completed", row_count, table_format, None)

    def _record(self, *entry: str | int | None) -> None:
        if self._entries:
            append_table(
                literal_dataframe(self._spark, [entry], _ENTRY_SCHEMA), self._entries
            )


def read_journal(spark: SparkSession, journal: str) -> DataFrame:
    """Return one row per run and attempted stage, with its status, output row count, table format and any error."""
    schema = concat_schemas(schema_of(run_no=IntegerType()), _ENTRY_SCHEMA)
    return read_table(spark, journal, schema).select(*schema.names)
