"""Tests for pseudonymization against the standard library's HMAC, and for customer erasure on synthetic data."""

import hmac

import pytest

from tallymill.privacy.erasure import INPUT_TABLES, erase_former_customers
from tallymill.privacy.pseudonyms import (
    IDENTIFYING_COLUMNS,
    pseudonymize,
    pseudonymized_tables,
    write_pseudonymized,
)
from tallymill.sources.tables import DataFolder
from tests.small_bank import ACCOUNTS, TABLES
from tests.support import to_row_multiset, get_file_mtimes, texts, write_data_folder


def compute_expected_token(key, column, value):
    if value is None or column not in IDENTIFYING_COLUMNS:
        return value
    return hmac.digest(key.encode(), f"{column}:{value}".encode(), "sha256").hex()[:32]


def test_all_ids_and_names_are_replaced_with_hmac_tokens(spark, awkward_dir):
    result = pseudonymized_tables(spark, awkward_dir)
    for name, table in DataFolder(spark, awkward_dir).bank().items():
        pseudonymized = result.where(result.table_name == name).select(*table.columns)
        assert pseudonymized.dtypes == table.dtypes
        assert to_row_multiset(pseudonymized.toArrow()) == {
            tuple(
                compute_expected_token("example-key", *cell)
                for cell in zip(table.columns, row)
            ): count
            for row, count in to_row_multiset(table.toArrow()).items()
        }


# Dummy keys: one exactly the hash block size and one longer.
@pytest.mark.parametrize("key", ["k" * 64, "schlüssel" * 9])
def test_key_of_any_length_does_not_leak_into_query_plan(spark, key):
    tokens = pseudonymize(
        spark.createDataFrame([("é",), ("",)], "account_id string"), key
    )
    assert texts(tokens) == sorted(
        compute_expected_token(key, "account_id", value) for value in ("é", "")
    )
    plans = tokens._jdf.queryExecution().toString()
    assert key not in plans and "0x" not in plans and "5D5D" not in plans


@pytest.mark.parametrize("key", [None, ""])
def test_missing_key_raises_before_writing(spark, awkward_dir, tmp_path, key):
    inputs, outputs = (
        DataFolder(spark, str(folder)).bank_paths()
        for folder in (awkward_dir, tmp_path)
    )
    with pytest.raises(ValueError, match="needs a key"):
        write_pseudonymized(spark, inputs, outputs, key)
    assert not get_file_mtimes(tmp_path)


def test_interrupted_erasure_resumes_after_account_rows_are_deleted(spark, tmp_path):
    changes = [
        (1, "2021-10-01", "close", account, None, None, None)
        for account in ("solo", "joint")
    ]
    accounts = [*ACCOUNTS, ("own", "bo", "checking", "1.00")]
    tables = TABLES | {"bank_accounts": accounts, "account_changes": changes}
    data = DataFolder(spark, write_data_folder(tmp_path / "data", **tables))
    paths = {name: data.path(name) for name in INPUT_TABLES}
    work_dir = str(tmp_path / "work")

    def fail_after_accounts_write(name):
        if name == "bank_accounts":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        erase_former_customers(
            spark, paths, work_dir, on_written=fail_after_accounts_write
        )
    assert "ada" not in texts(data.accounts().select("customer_id"))
    erase_former_customers(spark, paths, work_dir)
    assert texts(data.customers().select("customer_id")) == ["bo", "undated"]
    assert texts(data.accounts().select("account_id", "customer_id")) == [
        "joint bo",
        "own bo",
        "unheld undated",
    ]
    assert texts(data.transactions().select("transaction_id")) == ["4", "5", "7", "8"]
    assert texts(data.account_changes().select("account_id")) == ["joint"]
