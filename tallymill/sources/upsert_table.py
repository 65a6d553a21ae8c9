"""Merge-on-read upserts for plain Parquet, which cannot update rows in place.

A table is partitioned by a function of its key and stored under `snapshots/version=N/part=P` and
`changes/version=N/part=P`. An update writes only the affected keys as the next change set, and a read merges each
partition's change sets into its latest snapshot. Lookups scan only the partitions they need, and each partition is
compacted independently, so the cost of an update scales with the batch size rather than the table size.

A version is committed once Spark writes its success marker and is immutable from then on. An interrupted job therefore
leaves the previous state readable, and commits are idempotent. Only one job may write to a table at a time.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, negative
from pyspark.sql.types import LongType

from tallymill.operators.rows import (
    last_per_key,
    literal_dataframe,
    empty_dataframe,
    union_tables,
)
from tallymill.operators.skew import (
    anti_join_keys,
    join_dimension,
    semi_join_keys,
    prune_keys,
)
from tallymill.schemas import concat_schemas, schema_of
from tallymill.sources.export import SUCCESS_MARKER, write_once
from tallymill.sources.filesystem import glob, join_path
from tallymill.sources.tables import read_table
from tallymill.workspace import checkpoint

_SNAPSHOTS = "snapshots"
_CHANGES = "changes"

# Identifies a partition folder as (partition, version).
_Place = tuple[int, int]


def build_change_set(added: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
    """Build a change set from `added` rows with `weight` 1 and `replaced` rows from `lookup` with their weight negated.

    `added` must have at most one row per key. A key that appears only in `replaced` is deleted. Tables that never use
    `lookup` can omit `replaced`.
    """
    retractions = (
        [] if replaced is None else [replaced.withColumn("weight", negative("weight"))]
    )
    return union_tables([added.withColumn("weight", lit(1).cast("long")), *retractions])


class UpsertTable:
    """A keyed table stored in `folder`. `initial` defines its schema and supplies its rows until it has a snapshot.

    `part` is the partition expression. It maps the key columns to a non-null integer and must not change for the life
    of the table. If it is omitted, the table has a single partition.
    """

    def __init__(
        self,
        folder: str,
        keys: Sequence[str],
        initial: DataFrame,
        part: Column | None = None,
        compact_after: int = 50,
    ) -> None:
        self.folder = folder
        self.keys = keys
        self.initial = initial
        self.compact_after = compact_after
        self._spark = initial.sparkSession
        self._part = (lit(0) if part is None else part).cast("long").alias("part")
        self._prefetched: tuple[DataFrame, int] | None = None

    @property
    def version(self) -> int:
        """The latest committed version, or 0 before the first update."""
        return max([0, *self._versions(_SNAPSHOTS), *self._versions(_CHANGES)])

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default). Only partitions with changes need a join."""
        snapshots, pending = self._layout(partitions)
        rows = self._snapshot_rows(snapshots, partitions)
        if pending:
            changes = self._read(_CHANGES, pending)
            has_changes = col("part").isin(*dict(pending))
            rows_to_merge = rows.where(has_changes)
            unchanged_rows = anti_join_keys(
                rows_to_merge, prune_keys(changes.select(*self.keys), rows_to_merge)
            )
            upserted_rows = last_per_key(
                changes, self.keys, ["version", "weight"]
            ).where(col("weight") > 0)
            rows = union_tables(
                [rows.where(~has_changes), unchanged_rows, upserted_rows]
            )
        return rows.select(*self.initial.columns)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the current rows matching the keys in `wanted`. Duplicates collapse into one row, counted in `weight`.

        Snapshots are sorted by key, so within the scanned partitions, Parquet skips data outside the requested key range.
        """
        if self._prefetched:
            rows, prefetched_version = self._prefetched
            newer_changes = [
                self.change_set(version)
                for version in self._versions(_CHANGES)
                if version > prefetched_version
            ]
            return self._net_of(union_tables([rows, *newer_changes]), wanted)
        key = col(self.keys[0])
        [(partitions, min_key, max_key)] = wanted.agg(
            collect_set(self._part), F.min(key), F.max(key)
        ).collect()
        return self._net_of(
            self._ledger(partitions).where(key.between(min_key, max_key)), wanted
        )

    def lookup_near(
        self, probes: DataFrame, condition: Column, within: Column
    ) -> DataFrame:
        """Return the current rows that satisfy `condition` when joined to `probes`, weighted as in `lookup`.

        The join key is the first key column, which must be unique in `probes`. `within` is a broader predicate on the
        table's own columns, pushed down so that Parquet can skip files.
        """
        matched_rows = join_dimension(
            self._ledger().where(within), probes, self.keys[:1]
        ).where(condition)
        return self._net(matched_rows)

    @contextmanager
    def prefetched(self, wanted: DataFrame) -> Iterator[None]:
        """Scan the table once for all lookups inside the block. Those lookups may only request keys in `wanted`."""
        self._prefetched = checkpoint(self.lookup(wanted)), self.version
        try:
            yield
        finally:
            self._prefetched = None

    def change_set(self, version: int) -> DataFrame:
        """Read the change set of one version, for updating downstream tables."""
        schema = concat_schemas(self.initial.schema, schema_of(weight=LongType()))
        return read_table(
            self._spark,
            self._path(_CHANGES, version),
            schema,
            recursiveFileLookup="true",
        )

    def commit(self, version: int, changes: DataFrame) -> None:
        """Commit the result of `build_change_set` as `version`, unless that version already exists."""
        self._write(
            _CHANGES,
            version,
            changes.select(*self.initial.columns, "weight", self._part),
        )
        if version >= self.compact_after:
            _, pending = self._layout(
                [partition for partition, _ in self._places(_CHANGES, version=version)]
            )
            pending_counts = Counter(partition for partition, _ in pending)
            if to_compact := [
                partition
                for partition, count in pending_counts.items()
                if count >= self.compact_after
            ]:
                self.compact(to_compact)

    def create(self) -> None:
        """Write the initial rows as the first snapshot, unless the table already has one."""
        if not self._versions(_SNAPSHOTS):
            self._write_snapshot(0, self.initial, [])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows` as the next version. They may be derived from the current version."""
        snapshots, pending = self._layout()
        self._write_snapshot(self.version + 1, rows, dict(snapshots + pending))

    def compact(self, partitions: Collection[int]) -> None:
        """Snapshot the current rows of the given partitions, after which their older folders may be expired."""
        self.create()
        self._write_snapshot(self.version, self.read(partitions), partitions)

    def _write_snapshot(
        self, version: int, rows: DataFrame, partitions: Collection[int]
    ) -> None:
        """Write a snapshot with a zero-weight marker row in each of `partitions`, so even empty ones get a folder."""
        markers = literal_dataframe(
            self._spark,
            [(partition, 0) for partition in partitions],
            "part long, weight long",
        )
        self._write(
            _SNAPSHOTS,
            version,
            union_tables(
                [
                    build_change_set(rows.select(*self.initial.columns, self._part)),
                    markers,
                ]
            ),
        )

    def _write(self, kind: str, version: int, rows: DataFrame) -> None:
        """Write a version, rebalancing to avoid one file per task in every partition. Spark splits large partitions."""
        sorted_rows = rows.hint("rebalance", "part").sortWithinPartitions(
            "part", *self.keys
        )
        write_once(sorted_rows, self._path(kind, version), ["part"])

    def _path(self, kind: str, version: int | str) -> str:
        return join_path(self.folder, kind, f"version={version}")

    def _versions(self, kind: str) -> list[int]:
        markers = glob(self._spark, join_path(self._path(kind, "*"), SUCCESS_MARKER))
        return sorted(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )

    def _places(
        self,
        kind: str,
        partitions: Collection[int] | None = None,
        version: int | str = "*",
    ) -> list[_Place]:
        """List the partition folders of committed versions, oldest first within each partition."""
        partition_glob = (
            "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
        )
        folders = glob(
            self._spark, join_path(self._path(kind, version), f"part={partition_glob}")
        )
        committed_versions = set(self._versions(kind))
        matches = (
            re.search(r"version=(\d+)/part=(-?\d+)$", folder) for folder in folders
        )
        return sorted(
            (int(match[2]), int(match[1]))
            for match in matches
            if int(match[1]) in committed_versions
        )

    def _layout(
        self, partitions: Collection[int] | None = None
    ) -> tuple[list[_Place], list[_Place]]:
        """Return each partition's latest snapshot and the change sets committed after it."""
        latest = dict(self._places(_SNAPSHOTS, partitions))
        pending = [
            (part, version)
            for part, version in self._places(_CHANGES, partitions)
            if version > latest.get(part, 0)
        ]
        return list(latest.items()), pending

    def _read(self, kind: str, partition_versions: list[_Place]) -> DataFrame:
        schema = concat_schemas(
            self.initial.schema,
            schema_of(weight=LongType(), version=LongType(), part=LongType()),
        )
        if not partition_versions:
            return empty_dataframe(self._spark, schema)
        paths = [
            join_path(self._path(kind, version), f"part={partition}")
            for partition, version in partition_versions
        ]
        return read_table(
            self._spark, paths, schema, basePath=join_path(self.folder, kind)
        )

    def _snapshot_rows(
        self, snapshots: list[_Place], partitions: Collection[int] | None
    ) -> DataFrame:
        if self._versions(_SNAPSHOTS):
            return self._read(_SNAPSHOTS, snapshots).where(col("weight") > 0)
        rows = build_change_set(self.initial.select("*", self._part))
        return rows if partitions is None else rows.where(col("part").isin(*partitions))

    def _ledger(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Union the snapshot rows and pending changes. The weights of retracted rows sum to zero."""
        snapshots, pending = self._layout(partitions)
        return union_tables(
            [self._snapshot_rows(snapshots, partitions), self._read(_CHANGES, pending)]
        )

    def _net_of(self, changelog: DataFrame, wanted: DataFrame) -> DataFrame:
        return self._net(semi_join_keys(changelog, prune_keys(wanted, changelog)))

    def _net(self, changelog: DataFrame) -> DataFrame:
        return (
            changelog.groupBy(*self.initial.columns)
            .agg(F.sum("weight").alias("weight"))
            .where(col("weight") > 0)
        )
