"""Tests for incremental tables with out-of-order, duplicate and interrupted batches."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tallymill import schemas
from tallymill.incremental import accounts, backfill, totals, transactions
from tallymill.session import BROADCAST_LIMIT_BYTES, temporary_settings
from tallymill.sources import upsert_table
from tallymill.sources.tables import DataFolder, read_table
from tallymill.sources.upsert_table import UpsertTable, build_change_set
from tests.small_bank import ACCOUNTS, CUSTOMERS
from tests.support import (
    assert_matches_sql,
    bank,
    get_file_mtimes,
    make_dataframe,
    physical_plan,
    texts,
)


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def make_out_of_order_batches(df, id_column):
    """Split `df` into two batches that overlap in time, then redeliver the first."""
    return [df.where(col(id_column) % 2 == remainder) for remainder in (1, 0, 1)]


@pytest.fixture
def letters(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("b", 2), (None, 3)], "key string, value int"
    )
    return UpsertTable(str(tmp_path), ["key"], initial_df, compact_after=3)


def commit_changes(table, version, rows, deleted=()):
    spark = table.initial.sparkSession
    keys_df = spark.createDataFrame(
        [(key,) for key in (*dict(rows), *deleted)], "key string"
    )
    table.commit(
        version,
        build_change_set(
            spark.createDataFrame(rows, table.initial.schema), table.lookup(keys_df)
        ),
    )


def test_table_applies_inserts_updates_and_deletes_and_auto_compacts(
    spark, letters, tmp_path
):
    commit_changes(letters, 1, [("b", 20), ("c", 30)])
    commit_changes(letters, 2, [("c", 31)], deleted=["a"])
    assert texts(letters.read()) == ["None 3", "b 20", "c 31"]
    commit_changes(letters, 3, [("a", 10)], deleted=["c"])
    snapshot_df = spark.read.parquet(str(tmp_path / "snapshots" / "version=3")).where(
        "weight > 0"
    )
    assert (
        texts(snapshot_df.select("key", "value"))
        == texts(letters.read())
        == ["None 3", "a 10", "b 20"]
    )


def test_partitions_compact_independently_and_stay_empty_after_deletes(
    letters, tmp_path
):
    table = UpsertTable(
        str(tmp_path),
        ["key"],
        letters.initial,
        zeroifnull(F.ascii("key")),
        compact_after=2,
    )
    table.create()
    commit_changes(table, 1, [("a", 10), ("b", 20)])
    commit_changes(table, 2, [("c", 30)], deleted=["a"])
    assert [path.name for path in tmp_path.glob("snapshots/version=2/part=*")] == [
        f"part={ord('a')}"
    ]
    assert texts(table.read()) == ["None 3", "b 20", "c 30"]


def test_change_set_from_many_tasks_writes_one_file_per_partition(spark, tmp_path):
    df = spark.range(0, 60, numPartitions=6)
    table = UpsertTable(str(tmp_path), ["id"], df.limit(0), col("id") % 3)
    table.commit(1, build_change_set(df))
    assert len([*tmp_path.glob("changes/version=1/part=*/*.parquet")]) == 3
    assert texts(table.read()) == texts(df)


def test_prefetched_lookups_reflect_subsequent_commits(letters):
    commit_changes(letters, 1, [("a", 10)])
    with letters.prefetched(letters.initial.select("key")):
        for version in (2, 3, 4):
            commit_changes(letters, version, [("b", version)])
    assert texts(letters.change_set(2)) == ["b 2 -2", "b 2 1"]
    assert texts(letters.change_set(4)) == ["b 3 -1", "b 4 1"]


def test_large_batch_of_mostly_new_keys_does_not_shuffle_existing_rows(spark, letters):
    batch = [("a", 10), *((f"new{i}", 0) for i in range(50))]
    letters.create()
    with temporary_settings(
        spark,
        {BROADCAST_LIMIT_BYTES.key: "200", "spark.sql.autoBroadcastJoinThreshold": "0"},
    ):
        matched_df = letters.lookup(
            spark.createDataFrame(batch, letters.initial.schema).select("key")
        )
        commit_changes(letters, 1, batch)
        current_df = letters.read()
        for plan in map(physical_plan, (matched_df, current_df)):
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert texts(matched_df) == ["a 1 1"]
    assert (
        texts(current_df.where("value > 0")) == ["None 3", "a 10", "b 2", "b 2"]
        and current_df.count() == 54
    )


def test_incomplete_version_is_ignored_and_committed_version_is_immutable(
    letters, tmp_path
):
    incomplete_dir = tmp_path / "changes" / "version=1"
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.parquet").write_text(
        "made up: what a stopped write might leave"
    )
    assert letters.version == 0 and texts(letters.read()) == texts(letters.initial)
    commit_changes(letters, 1, [("a", 10)])
    commit_changes(letters, 1, [("a", 99)])
    assert texts(letters.read()) == ["None 3", "a 10", "b 2", "b 2"]


def test_transaction_upserts_are_independent_of_feed_batching(data, tmp_path):
    table = transactions.get_or_create_transaction_table(
        str(tmp_path), data.transactions()
    )
    for batch in make_out_of_order_batches(data.feed(), "delivery_id"):
        transactions.apply_messages(table, batch)
    assert_matches_sql(
        transactions.feed_upsert_transactions,
        data.folder,
        table.read().drop(*schemas.DELIVERY.names),
    )


def test_account_upserts_are_independent_of_change_log_batching(data, tmp_path):
    for batch in make_out_of_order_batches(data.account_changes(), "change_id"):
        current_df = accounts.upsert_changes(data.accounts(), batch, str(tmp_path))
    assert_matches_sql(accounts.account_changes_upsert, data.folder, current_df)


def test_totals_recover_from_interruption_between_table_commits(data, tmp_path):
    first_batch, *remaining_batches = make_out_of_order_batches(
        data.feed(), "delivery_id"
    )
    transaction_table = transactions.get_or_create_transaction_table(
        str(tmp_path / "transactions"), data.transactions()
    )
    transactions.apply_messages(transaction_table, first_batch)
    restarted_totals = totals.MonthlyTotals(str(tmp_path), data.bank())
    for batch in remaining_batches:
        restarted_totals.apply(batch)
    assert_matches_sql(
        totals.incremental_monthly_totals, data.folder, restarted_totals.read()
    )


def test_updated_transaction_is_retracted_from_previous_account_and_month(
    spark, tmp_path
):
    initial_tables = bank(
        spark, [("1", "solo", "2021-09-30", "5.00", "deposit")], ACCOUNTS, CUSTOMERS
    )
    monthly_totals = totals.MonthlyTotals(str(tmp_path), initial_tables)
    assert texts(monthly_totals.read()) == ["solo 2021-09 5.00 0.00"]
    monthly_totals.apply(
        make_dataframe(
            spark,
            schemas.FEED,
            [(1, "2021-10-02", "1", "joint", "2021-10-01", "7.00", "withdrawal")],
        )
    )
    assert texts(monthly_totals.read()) == ["joint 2021-10 0.00 14.00"]


def test_single_message_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    transaction_rows = [
        (str(i * 10_000), "solo", f"2021-{i % 9 + 1:02}-01", "1.00", "deposit")
        for i in range(1, 91)
    ]
    monthly_totals = totals.MonthlyTotals(
        str(tmp_path), bank(spark, transaction_rows, ACCOUNTS, CUSTOMERS)
    )
    assert len([*tmp_path.glob("transactions/snapshots/*/part=*")]) >= 8
    read_paths = []

    def spy_read_table(session, paths, *args, **kwargs):
        read_paths.extend(
            Path(path).relative_to(tmp_path).parts
            for path in paths
            if isinstance(paths, list)
        )
        return read_table(session, paths, *args, **kwargs)

    monkeypatch.setattr(upsert_table, "read_table", spy_read_table)
    monthly_totals.apply(
        make_dataframe(
            spark,
            schemas.FEED,
            [(1, "2021-10-02", "20000", "solo", "2021-07-01", "5.00", "deposit")],
        )
    )
    assert [table for table, *_ in read_paths] == ["transactions", "totals", "totals"]
    assert [partition for *_, partition in read_paths[1:]] == [
        "part=202103",
        "part=202107",
    ]
    assert texts(monthly_totals.read().where("total_deposit <> 10")) == [
        "solo 2021-03 9.00 0.00",
        "solo 2021-07 15.00 0.00",
    ]


def test_backfill_is_append_only_and_idempotent(data, tmp_path):
    def run_backfill(feed):
        return backfill.backfill_months(
            data.bank(), feed, str(tmp_path / "table")
        ), get_file_mtimes(tmp_path, "*.parquet")

    _, history_files = run_backfill(data.feed().limit(0))
    df, all_files = run_backfill(data.feed())
    assert history_files.items() < all_files.items()
    affected_partitions = {
        f"year_month={month}"
        for month in texts(df.where("from_feed").select("year_month"))
    }
    assert {
        Path(path).parent.name for path in all_files.keys() - history_files.keys()
    } == affected_partitions

    df, files_after_second_run = run_backfill(data.feed())
    assert files_after_second_run == all_files
    assert_matches_sql(
        backfill.classified_month_backfill, data.folder, backfill.summarise_months(df)
    )


def test_backfill_ignores_uncommitted_files_from_crashed_run(data, tmp_path):
    backfill.backfill_months(data.bank(), data.feed().limit(0), str(tmp_path))
    data_file = next(tmp_path.glob("*/*.parquet"))
    # Simulate the output of a task that finished just before its job crashed.
    uncommitted_dir = (
        tmp_path
        / "_temporary"
        / "0"
        / "task_202110010000_0001_m_000000"
        / data_file.parent.name
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-leftover.parquet").write_bytes(data_file.read_bytes())
    df = backfill.backfill_months(data.bank(), data.feed(), str(tmp_path))
    assert_matches_sql(
        backfill.classified_month_backfill, data.folder, backfill.summarise_months(df)
    )


def test_backfill_rejects_directory_with_unrelated_files(data, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(FileExistsError, match="notes.txt"):
        backfill.backfill_months(data.bank(), data.feed(), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
