"""Compaction preserves all rows, skips already compact partitions, and recovers from an interrupted write."""

import pytest
from pyspark.sql import DataFrameWriter

from tallymill import schemas
from tallymill.sources.monthly_table import (
    SCHEMA,
    append_by_month,
    compact_months,
    file_sizes_by_month,
)
from tallymill.sources.tables import read_table
from tests.support import get_file_mtimes, make_dataframe, texts

INITIAL_ROWS = [("1", "a", "2021-10-05", "1.00", "fee")] * 90 + [
    (None, None, None, None, None)
] * 6


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    append_by_month(
        make_dataframe(
            spark, schemas.TRANSACTIONS, [("0", "a", "2021-09-05", "2.00", "fee")]
        ),
        path,
    )
    append_by_month(
        make_dataframe(spark, schemas.TRANSACTIONS, INITIAL_ROWS)
        .coalesce(1)
        .repartition(6),
        path,
    )
    return path


def test_compaction_rewrites_only_partitions_with_too_many_files(spark, table):
    rows = texts(read_table(spark, table, SCHEMA))
    september_mtimes = get_file_mtimes(f"{table}/year_month=2021-09")
    target_bytes = sum(file_sizes_by_month(spark, table)["2021-10"]) // 3 + 1
    assert compact_months(spark, table, target_bytes) == ["2021-10", "unknown"]
    assert len(file_sizes_by_month(spark, table)["2021-10"]) == 3
    assert (
        compact_months(spark, table) == ["2021-10", "unknown"]
        and compact_months(spark, table) == []
    )
    assert (
        texts(read_table(spark, table, SCHEMA)) == rows
        and get_file_mtimes(f"{table}/year_month=2021-09") == september_mtimes
    )
    assert len(get_file_mtimes(table, "*.parquet")) == 3


def test_append_and_compaction_use_concurrent_writers_instead_of_sorting(
    spark, table, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def record_limit_and_write(writer, path, **options):
        if path == table:
            writer_limits.append(int(spark.conf.get(config_key)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    append_by_month(make_dataframe(spark, schemas.TRANSACTIONS, INITIAL_ROWS), table)
    compact_months(spark, table)
    assert len(writer_limits) == 2 and min(writer_limits) > len(
        file_sizes_by_month(spark, table)
    )
    assert (
        spark.conf.get(config_key) == "0"
        and read_table(spark, table, SCHEMA).count() == 2 * len(INITIAL_ROWS) + 1
    )


def test_interrupted_partition_overwrite_recovers_without_data_loss(
    spark, table, monkeypatch
):
    rows = texts(read_table(spark, table, SCHEMA))
    original_write = DataFrameWriter.parquet

    def fail_after_partial_write(writer, path, **options):
        if path != table:
            return original_write(writer, path, **options)
        original_write(
            writer._df.limit(1).write.option("partitionOverwriteMode", "dynamic"),
            path,
            **options,
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", fail_after_partial_write)
        compact_months(spark, table)
    assert texts(read_table(spark, table, SCHEMA)) != rows
    with pytest.raises(RuntimeError, match="Finish the compaction"):
        append_by_month(
            make_dataframe(spark, schemas.TRANSACTIONS, INITIAL_ROWS), table
        )
    compact_months(spark, table)
    assert texts(read_table(spark, table, SCHEMA)) == rows
    append_by_month(make_dataframe(spark, schemas.TRANSACTIONS, INITIAL_ROWS), table)
