"""Monthly closes share one stored copy of the transactions, but each reads it as of its own month end."""

from datetime import date

import pytest

from tallymill.plans.monthly_close import close_month, monthly_close_run
from tallymill.sources.tables import DataFolder
from tests.small_bank import TABLES
from tests.support import (
    assert_matches_sql,
    get_scanned_columns,
    get_shuffled_columns,
    texts,
    write_data_folder,
)

HISTORY = [("1", "solo", "2021-09-01", "1.00", "deposit")] * 2 + [
    ("2", "solo", "2021-09-02", "10.00", "deposit")
]
FEED = [
    (1, "2021-10-05", "3", "solo", "2021-10-05", "999.00", "deposit"),
    (2, "2021-10-31 23:59:59", "3", "solo", "2021-10-05", "100.00", "deposit"),
    (3, "2021-11-01", "1", "joint", "2021-09-01", "1000.00", "deposit"),
    (4, "2021-11-02", "3", "solo", "2021-10-05", "200.00", "deposit"),
    (5, "2021-11-03", "2", "solo", "2021-09-02", None, "deposit"),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_data_folder(
        tmp_path / "data",
        **TABLES | {"bank_transactions": HISTORY, "transaction_feed": FEED},
    )


@pytest.mark.usefixtures("no_broadcasts", "far_from_utc")
def test_close_run_shuffles_transactions_once_by_id_and_once_by_account(
    spark, data_dir, written_plans
):
    totals = (
        monthly_close_run(spark, data_dir)
        .where("output_name = 'classified_data'")
        .drop("output_name")
    )
    assert texts(totals) == ["2021-10 4 112.000000", "2021-11 4 2210.000000"]
    unclassified_shuffles = [
        columns
        for columns in get_shuffled_columns(*written_plans)
        if "classification" not in columns
    ]
    assert sum("amount" in columns for columns in unclassified_shuffles) == 2
    assert not spark.catalog.listTables(pattern="tallymill_*")


def test_close_summaries_share_one_transaction_scan(spark, data_dir, written_plans):
    monthly_close_run(spark, data_dir)
    scans = get_scanned_columns(
        *(plan for plan in written_plans if "classification" not in plan)
    )
    assert sum({"transaction_date", "known_from"} <= columns for columns in scans) == 1


@pytest.mark.usefixtures("no_broadcasts", "small_tasks", "small_hot_keys")
def test_shared_aggregates_apply_corrections_with_duplicates_nulls_and_hot_keys(
    spark, tmp_path
):
    hot_key_rows = [
        (f"b{i}", "joint", "2021-08-01", "2.50", "Withdrawal") for i in range(300)
    ]
    incomplete_rows = [
        (None, "solo", "2021-06-01", "7.00", "deposit"),
        ("4", None, "2021-06-01", "7.00", "deposit"),
        ("5", "solo", "2021-06-01", "7.00", None),
        ("6", "solo", "2021-07-01", "8.00", ""),
    ]
    corrections = [
        (6, "2021-11-04", "5", "solo", "2021-05-01", "7.00", "fee"),
        (7, "2021-11-04", "6", "", "2021-07-01", "8.00", ""),
        (8, "2021-11-04", "b0", "solo", "2021-08-01", "2.50", "deposit"),
    ]
    tables = TABLES | {
        "bank_transactions": HISTORY + hot_key_rows + incomplete_rows * 2,
        "transaction_feed": FEED + corrections,
    }
    data_dir = write_data_folder(tmp_path / "data", **tables)
    assert_matches_sql(monthly_close_run, data_dir, monthly_close_run(spark, data_dir))


def test_close_month_ignores_messages_after_month_end(spark, data_dir, tmp_path):
    outputs = close_month(
        DataFolder(spark, data_dir), date(2021, 10, 15), str(tmp_path / "editions")
    )
    rows = outputs["classified_data"].select("transaction_id", "amount")
    assert texts(rows) == ["1 1.00", "1 1.00", "2 10.00", "3 100.00"]
