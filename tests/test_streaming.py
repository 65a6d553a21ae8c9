"""Tests that streaming jobs produce correct results despite out-of-order input and mid-batch failures."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tallymill import schemas
from tallymill.session import temporary_settings
from tallymill.sources.tables import DataFolder
from tallymill.sources.upsert_table import UpsertTable
from tallymill.streaming import bursts, ingest, live_reports, new_accounts
from tallymill.streaming.live_reports import StreamingBank
from tallymill.streaming.runtime import StreamTarget, read_stream, replayed
from tests.small_bank import CUSTOMERS, TRANSACTIONS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    bank,
    make_dataframe,
    texts,
    write_csv_files,
)


def adapt_bank_job(start_job):
    return lambda feed, changes, static_bank, target: start_job(
        StreamingBank(feed, static_bank), target
    )


def adapt_feed_job(start_job):
    return lambda feed, changes, static_bank, target: start_job(feed, target)


def adapt_two_stream_job(start_job):
    return lambda feed, changes, static_bank, target: start_job(feed, changes, target)


JOBS = {
    live_reports.stream_classified_data: adapt_bank_job(
        live_reports.start_classification
    ),
    live_reports.stream_monthly_totals: adapt_bank_job(
        live_reports.start_monthly_totals
    ),
    live_reports.stream_weekly_counts: adapt_bank_job(live_reports.start_weekly_counts),
    live_reports.stream_customer_average: adapt_bank_job(
        live_reports.start_customer_averages
    ),
    live_reports.stream_largest_transactions: adapt_bank_job(
        live_reports.start_daily_largest
    ),
    ingest.stream_drop_redeliveries: adapt_feed_job(ingest.start_deduplication),
    bursts.stream_account_bursts: adapt_feed_job(bursts.start_burst_detection),
    new_accounts.stream_new_account_join: adapt_two_stream_job(
        new_accounts.start_opening_matches
    ),
}


class LandingZone:
    """A landing directory of Parquet files used as a streaming source."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_stream(spark, str(folder), schema)

    def deliver(self, table):
        pq.write_table(table, self.folder / f"{len([*self.folder.iterdir()])}.parquet")

    def deliver_rows(self, *rows):
        self.deliver(make_arrow_table(self.schema, rows))


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path / "feed", schemas.FEED)


@pytest.fixture
def changes(spark, tmp_path):
    return LandingZone(spark, tmp_path / "changes", schemas.ACCOUNT_CHANGES)


@pytest.fixture
def target(tmp_path):
    return StreamTarget(str(tmp_path / "job"))


def delete_checkpoint_commit(target, batch_id):
    """Delete a batch's commit log entry to simulate a crash between writing the batch and committing it."""
    for commit_file in Path(target.folder, "checkpoint", "commits").glob(
        f"*{batch_id}*"
    ):
        commit_file.unlink()


def make_message(delivery_id, received_at):
    return (
        delivery_id,
        received_at,
        str(delivery_id),
        "solo",
        "2021-10-01",
        "1.00",
        "deposit",
    )


def test_late_message_merges_adjacent_sessions(feed, target):
    def run_burst_detection():
        result_df = bursts.start_burst_detection(
            feed.stream, target, min_messages=2
        ).finish()
        return texts(result_df.select("message_count"))

    times = ["10:00", "10:30", "11:30", "11:31", "12:01:00.000001"]
    feed.deliver_rows(
        *(
            make_message(delivery_id, f"2021-10-01 {time}")
            for delivery_id, time in enumerate(times)
        )
    )
    assert run_burst_detection() == ["2", "2"]
    feed.deliver_rows(make_message(9, "2021-10-01 11:00"))
    assert run_burst_detection() == ["5"]


def test_drops_only_rows_exceeding_max_lateness(feed, changes, target):
    def run_stream_join():
        job = new_accounts.start_opening_matches(
            feed.stream, changes.stream, target, max_lateness=timedelta(days=2)
        )
        return texts(job.finish().select("delivery_id"))

    changes.deliver_rows((1, "2021-10-08", "open", "solo", "ada", "checking", "0.00"))
    feed.deliver_rows(make_message(1, "2021-10-08"))
    assert run_stream_join() == ["1"]
    feed.deliver_rows(make_message(2, "2021-10-07"), make_message(3, "2021-10-02"))
    assert run_stream_join() == ["1", "2"]


def test_csv_ingest_processes_each_file_once(spark, tmp_path, target):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for transaction_id, file_name in enumerate(["first.csv", "the 2nd+last.csv"]):
        (landing_dir / file_name).write_text(
            f"header\n{transaction_id},solo,2021-10-01,1,fee\n"
        )
        result_df = ingest.start_csv_ingest(spark, str(landing_dir), target).finish()
    assert texts(result_df.select("transaction_id", "file_name")) == [
        "0 first.csv",
        "1 the 2nd+last.csv",
    ]


def test_csv_ingest_is_idempotent_with_blank_headers_and_hidden_files(
    spark, awkward_dir, tmp_path, target
):
    landing_dir = write_csv_files(awkward_dir, "transactions", tmp_path / "landing")
    for _ in range(2):
        result_df = ingest.start_csv_ingest(spark, landing_dir, target).finish()
    assert_matches_sql(ingest.stream_csv_ingest, awkward_dir, result_df)


def test_adjacent_session_lookup_is_scoped_per_account(spark, tmp_path):
    def make_sessions(*account_days):
        rows = [
            (account_id, f"2021-{day} 10:00", f"2021-{day} 10:20", 1, "1.00")
            for account_id, day in account_days
        ]
        return make_dataframe(spark, StructType.fromDDL(bursts.SESSION_SCHEMA), rows)

    existing_df = make_sessions(
        *(
            (account_id, day)
            for account_id in "abc"
            for day in ("06-01", "08-01", "10-01")
        )
    )
    table = UpsertTable(str(tmp_path), bursts.SESSION_KEY, existing_df)
    adjacent_df = bursts.find_adjacent_sessions(
        table, make_sessions(("a", "06-01"), ("b", "10-01")), gap=0
    )
    assert texts(adjacent_df.selectExpr("account_id", "month(first_at)")) == [
        "a 6",
        "b 10",
    ]


def test_failed_write_leaves_previous_table_readable(feed, target):
    counts_df = feed.stream.groupBy("account_id").count()
    failing_df = counts_df.selectExpr(
        "account_id", "if(count > 1, raise_error('stopped on purpose'), count) AS count"
    )
    feed.deliver_rows(make_message(1, "2021-10-01"))
    assert texts(target.replace(failing_df).finish()) == ["solo 1"]
    feed.deliver_rows(make_message(2, "2021-10-01"))
    failing_job = target.replace(failing_df)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        failing_job.finish()
    assert texts(failing_job.read()) == ["solo 1"]
    assert texts(target.replace(counts_df).finish()) == ["solo 2"]


@pytest.mark.usefixtures("small_hot_keys")
def test_state_shards_scale_with_shuffle_partitions_and_stay_fixed_per_checkpoint(
    spark, tmp_path
):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'busy', string(id)) AS account_id"
    )

    def get_shard_counts(folder, num_partitions):
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            default, hot_keys = new_accounts.plan_state_shards(
                spark, StreamTarget(str(tmp_path / folder)), skewed_df
            )
        return default, *hot_keys.values()

    small_plan = get_shard_counts("narrow", 20)
    large_plan = get_shard_counts("wide", 300)
    assert small_plan == (7, pytest.approx(13, abs=3)) and large_plan == (
        25,
        pytest.approx(200, abs=10),
    )
    assert get_shard_counts("narrow", 300) == small_plan


def test_classification_rejects_empty_accounts(spark, feed, target):
    with pytest.raises(ValueError, match='DataFrame "accounts" is empty.'):
        live_reports.start_classification(
            StreamingBank(feed.stream, bank(spark, TRANSACTIONS, [], CUSTOMERS)), target
        )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_produces_multiple_micro_batches(
    spark, awkward_dir, tmp_path, target, files
):
    feed_df = DataFolder(spark, awkward_dir).feed()
    archive = DataFolder(spark, str(tmp_path))
    batch_sizes = []
    feed_df.repartition(files).write.parquet(archive.path("transaction_feed"))
    with replayed(archive, "transaction_feed") as stream:
        target.for_each_batch(
            stream, lambda batch_df, _: batch_sizes.append(batch_df.count())
        ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == feed_df.count()
