"""Temporary tables bucketed by key, so later joins and aggregations on that key need no further shuffle."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.operators.rows import union_tables
from tallymill.operators.skew import KeySpread
from tallymill.sources.export import table_writer, write_once
from tallymill.sources.filesystem import join_path
from tallymill.sources.tables import read_table


@dataclass(frozen=True)
class Bucketed:
    """A table split into `parts` with disjoint keys: a bucketed part, plus a hot-key part if there are hot keys.

    Tables stored with the same `spread` assign each key to the same part.
    """

    spread: KeySpread
    parts: list[DataFrame]

    @classmethod
    def store(cls, df: DataFrame, spread: KeySpread, folder: str) -> "Bucketed":
        """Bucket `df` and write it under a new folder, which must exist for as long as the result is in use."""
        regular_df, hot_df = spread.split(df)
        repartitioned_df = regular_df.repartition(spread.tasks, *spread.keys)
        return cls(
            spread, [repartitioned_df] if hot_df is None else [repartitioned_df, hot_df]
        ).save(folder)

    def save(self, folder: str) -> "Bucketed":
        """Write the result of `transform` like `store`, keeping each part's partitioning to avoid a shuffle."""
        parts = [
            _write_buckets(self.parts[0], self.spread, join_path(folder, "buckets"))
        ]
        if self.spread.hot:
            hot_df = self.parts[1]
            write_once(hot_df, join_path(folder, "hot"))
            parts.append(
                read_table(hot_df.sparkSession, join_path(folder, "hot"), hot_df.schema)
            )
        return Bucketed(self.spread, parts)

    @property
    def rows(self) -> DataFrame:
        return union_tables(self.parts)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Bucketed":
        """Apply `func` to each part. It may filter, project or aggregate, but must preserve the keys."""
        return Bucketed(self.spread, [func(part) for part in self.parts])


def _write_buckets(df: DataFrame, spread: KeySpread, path: str) -> DataFrame:
    """Write `df` as a bucketed table and read it back.

    Spark only gets bucketing metadata from the catalog. The entry can be dropped once the scan has been resolved.
    """
    spark = df.sparkSession
    table_name = f"tallymill_{uuid.uuid4().hex}"
    writer = table_writer(df).option("path", path)
    try:
        writer.bucketBy(spread.tasks, *spread.keys).sortBy(*spread.keys).saveAsTable(
            table_name
        )
        return spark.table(table_name).select(*df.columns)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
