"""Tests for the merge, the six reports and the batch job, checked against hand-computed results."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import unix_seconds

from tallymill.functions.classes import Cutoffs
from tallymill.plans.analysis import SUMMARIES, analyze, analyze_groups
from tallymill.plans.batch import (
    REPORTS,
    compute_control_totals,
    load_reports,
    report_paths,
    run_batch,
)
from tallymill.plans.consistency import check_reports
from tallymill.plans.enrichment import enrich, enrich_tables
from tallymill.plans.journal import read_journal
from tallymill.plans.merge import group_by_account, has_merged_rows, merge_tables
from tallymill.sources.tables import BankTables, DataFolder, load_bank
from tests.small_bank import ACCOUNTS, CUSTOMERS, TABLES, TRANSACTIONS
from tests.support import (
    bank,
    get_file_mtimes,
    get_formatted_plan,
    physical_plan,
    get_scanned_columns,
    get_shuffled_columns,
    texts,
    write_data_folder,
)

MERGED_COLUMNS = (
    "customer_id:string,account_id:string,transaction_id:string,transaction_date:timestamp,amount:decimal(18,2),"
    "transaction_type:string,year_month:string,account_type:string,balance:decimal(18,2),customer_name:string,"
    "join_date:timestamp"
)
EXPECTED_COLUMNS = {
    "total_deposits_withdrawals": (
        "account_id:string,year_month:string,total_deposit:decimal(28,2),total_withdrawal:decimal(28,2)"
    ),
    "total_balance_by_account_type": "account_type:string,year_month:string,total_balance:decimal(28,2)",
    "avg_transaction_per_customer": "customer_id:string,avg_transaction_amount:decimal(22,6)",
    "classified_data": f"{MERGED_COLUMNS},classification:string",
    "weekly_aggregates": "classification:string,week_number:int,transaction_count:bigint",
    "largest_transactions": f"{MERGED_COLUMNS},classification:string",
}
EXPECTED_ROWS = {
    "total_deposits_withdrawals": [
        "joint 2024-01 1000.00 0.00",
        "joint 2024-12 0.00 0.00",
        "solo 2023-01 1000.01 499.99",
        "solo 2024-01 0.00 0.00",
    ],
    "total_balance_by_account_type": [
        "checking 2023-01 20.00",
        "checking 2024-01 10.00",
        "savings 2024-01 400.00",
        "savings 2024-12 400.00",
    ],
    "avg_transaction_per_customer": ["ada 599.400000", "bo 750.000000"],
    "classified_data": [
        "1 ada high",
        "2 ada low",
        "3 ada low",
        "4 ada medium",
        "4 bo medium",
        "5 ada medium",
        "5 bo medium",
    ],
    "weekly_aggregates": ["high 52 1", "low 1 1", "low 5 1", "medium 1 4"],
    "largest_transactions": ["1 ada high", "2 ada low", "5 ada medium"],
}
# Synthetic edge cases: a tie in a different week, empty strings, null keys and duplicate rows.
EDGE_CASE_TABLES = {
    "bank_transactions": [
        *TRANSACTIONS * 2,
        ("", "joint", "2023-06-01", "1000.01", ""),
        (None, "solo", "2023-06-01", "7000.00", "deposit"),
        ("9", None, "2023-06-01", "7000.00", "deposit"),
        ("9", "solo", None, "7000.00", "deposit"),
    ],
    "bank_accounts": [
        *ACCOUNTS,
        ACCOUNTS[0],
        (None, "ada", "savings", "1.00"),
        ("solo", None, "savings", "1.00"),
    ],
    "bank_customers": [*CUSTOMERS, CUSTOMERS[1], (None, "Di Moor", "2019-05-05")],
}


def assert_reports(reports, names=REPORTS):
    assert tuple(reports) == tuple(names)
    for name, df in reports.items():
        assert df.schema.simpleString() == f"struct<{EXPECTED_COLUMNS[name]}>"
        columns = (
            ["transaction_id", "customer_id", "classification"]
            if "transaction_id" in df.columns
            else ["*"]
        )
        assert texts(df.select(*columns)) == EXPECTED_ROWS[name]


@pytest.fixture
def tables(spark):
    return bank(spark, TRANSACTIONS, ACCOUNTS, CUSTOMERS)


@pytest.fixture
def stored(spark, tmp_path_factory):
    """Return a factory that writes the small bank dataset, with any table overrides, and returns its input paths."""
    return lambda **overrides: DataFolder(
        spark, write_data_folder(tmp_path_factory.mktemp("data"), **TABLES | overrides)
    ).bank_paths()


@pytest.fixture
def outputs(tmp_path):
    return report_paths(str(tmp_path))


@pytest.mark.usefixtures("far_from_utc")
def test_merged_dates_are_midnight_utc_regardless_of_session_timezone(tables):
    merged_df = merge_tables(tables)
    assert merged_df.schema.simpleString() == f"struct<{MERGED_COLUMNS}>"
    first_df = merged_df.where("transaction_id = '1'")
    assert texts(
        first_df.select(
            unix_seconds("transaction_date"), unix_seconds("join_date"), "year_month"
        )
    ) == ["1672531200 1514764800 2023-01"]


def test_null_filters_are_pushed_down_to_parquet_scan(spark, sample_dir):
    plan = physical_plan(merge_tables(DataFolder(spark, sample_dir).bank()))
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(account_id)" in plan
    assert "Exchange hashpartitioning" not in plan


def test_builds_reports_from_caller_supplied_merged_table(tables):
    merged_df = merge_tables(tables)
    assert_reports(analyze(merged_df) | enrich(merged_df))


def test_average_is_rounded_once_half_away_from_zero(spark):
    transactions = [("1", "solo", "2020-01-01", "0.00", "fee")] * 31 + [
        ("2", "solo", "2020-01-01", "-0.01", "fee")
    ]
    avg_df = analyze(merge_tables(bank(spark, transactions, ACCOUNTS, CUSTOMERS)))[
        "avg_transaction_per_customer"
    ]
    assert texts(avg_df) == ["ada -0.000313"]


def test_cutoffs_are_configurable(tables):
    largest_df = enrich(merge_tables(tables), Cutoffs(medium_from=0, high_above=500))[
        "largest_transactions"
    ]
    assert texts(largest_df.select("classification", "amount")) == [
        "high 1000.01",
        "low -3.00",
        "medium 500.00",
    ]
    with pytest.raises(ValueError, match="exceeds"):
        Cutoffs(medium_from=2, high_above=1)


@pytest.mark.parametrize("name", ["transactions", "accounts", "customers"])
def test_error_identifies_missing_or_empty_input(tables, name):
    with pytest.raises(ValueError, match=f'DataFrame "{name}" is missing.'):
        BankTables(
            **{
                table_name: df
                for table_name, df in tables.items()
                if table_name != name
            }
        )
    with pytest.raises(ValueError, match=f'DataFrame "{name}" is empty.'):
        merge_tables(replace(tables, **{name: getattr(tables, name).limit(0)}))


def test_input_with_only_incomplete_rows_is_not_rejected_as_empty(spark):
    assert merge_tables(
        bank(spark, TRANSACTIONS, ACCOUNTS, [("ada", None, None)])
    ).isEmpty()


def test_error_lists_all_missing_columns(tables):
    with pytest.raises(
        ValueError, match=r"missing required columns: \['year_month', 'balance'\]"
    ):
        analyze(merge_tables(tables).drop("year_month", "balance"))
    with pytest.raises(ValueError, match=r"\['account_type', 'balance'\].*accounts"):
        replace(tables, accounts=tables.accounts.drop("account_type", "balance"))


def test_empty_merged_table_yields_empty_summaries_and_fails_enrichment(tables):
    empty_df = merge_tables(tables).limit(0)
    assert all(summary.isEmpty() for summary in analyze(empty_df).values())
    for merged_df in (empty_df, None):
        with pytest.raises(ValueError, match="Merged data is missing or empty."):
            enrich(merged_df)


def test_has_merged_rows_finds_single_match_after_many_unmatched_rows(spark):
    unmatched_rows = [("9", "stray", "2020-01-01", "1.00", "fee")] * 20_000
    assert has_merged_rows(
        bank(spark, [*unmatched_rows, TRANSACTIONS[0]], ACCOUNTS, CUSTOMERS)
    )
    assert not has_merged_rows(bank(spark, unmatched_rows, ACCOUNTS, CUSTOMERS))


def test_has_merged_rows_skips_join_despite_leading_unmatched_account(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "tallymill.plans.merge.holder_copies",
        lambda _: pytest.fail("The tables were joined."),
    )
    unmatched_rows = [("9", "", "2020-01-01", "1.00", "fee")] * 100
    assert has_merged_rows(
        bank(spark, unmatched_rows + TRANSACTIONS, ACCOUNTS, CUSTOMERS)
    )


def test_has_merged_rows_finds_match_after_unmatched_transactions_and_customers(spark):
    unmatched_transactions = [("9", "", "2020-01-01", "1.00", "fee")] * 100
    unmatched_customers = [(f"idle{i}", "name", "2019-01-01") for i in range(100)]
    assert has_merged_rows(
        bank(
            spark,
            unmatched_transactions + TRANSACTIONS,
            ACCOUNTS,
            unmatched_customers + CUSTOMERS,
        )
    )


def test_largest_transactions_ignores_many_larger_unmatched_rows(spark):
    unmatched_rows = [
        ("9", f"stray{i}", "2020-01-01", f"{5000 + i}", "fee") for i in range(500)
    ]
    largest_df = enrich_tables(
        bank(spark, unmatched_rows + TRANSACTIONS, ACCOUNTS, CUSTOMERS),
        "largest_transactions",
    )
    assert_reports({"largest_transactions": largest_df}, ["largest_transactions"])


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_batch_writes_all_reports_in_order(spark, stored, outputs, table_format):
    written_names = []
    assert_reports(
        run_batch(
            spark, stored(), outputs, table_format, on_written=written_names.append
        )
    )
    assert tuple(written_names) == REPORTS
    assert_reports(
        {
            name: spark.read.format(table_format).load(path)
            for name, path in outputs.items()
        }
    )


def test_batch_writes_only_selected_reports(spark, stored, outputs, tmp_path):
    selected = ["largest_transactions", "weekly_aggregates"]
    assert_reports(run_batch(spark, stored(), outputs, reports=selected), selected)
    assert sorted(path.name for path in tmp_path.iterdir()) == selected


def make_skewed_tables(crowd=0):
    """Build tables for 400 accounts with two transactions and one holder each; the first gets `crowd` extra holders."""
    account_holders = [(i, i) for i in range(400)] + [(0, i + 1) for i in range(crowd)]
    return {
        "bank_transactions": [
            (f"{i}", f"a{i % 400}", "2020-01-01", f"{2 * i}", "deposit")
            for i in range(800)
        ],
        "bank_accounts": [
            (f"a{account}", f"c{customer}", "checking", "1.00")
            for account, customer in account_holders
        ],
        "bank_customers": [(f"c{i}", f"name{i}", "2019-01-01") for i in range(400)],
    }


@pytest.mark.usefixtures("no_broadcasts", "small_tasks")
def test_transactions_are_shuffled_once_with_more_buckets_than_partitions(
    spark, stored, outputs, written_plans
):
    table_rows = make_skewed_tables()
    # Incomplete rows inflate the bucket count, so it differs from the task count the valid rows alone would need.
    table_rows["bank_transactions"] += [
        ("0", "a0", "2020-01-01", None, "deposit")
    ] * 200
    reports = run_batch(spark, stored(**table_rows), outputs)
    assert "classified_data 800 639200.000000" in texts(compute_control_totals(reports))
    unclassified = [
        columns
        for columns in get_shuffled_columns(*written_plans)
        if "classification" not in columns
    ]
    assert sum("transaction_id" in columns for columns in unclassified) == 1


@pytest.mark.usefixtures("no_broadcasts", "small_tasks", "small_hot_keys")
def test_account_with_many_holders_is_salted_without_shuffling_other_accounts(
    spark, stored, outputs, tmp_path
):
    inputs = stored(**make_skewed_tables(crowd=300))
    tables = load_bank(spark, inputs)
    groups = group_by_account(tables, str(tmp_path / "groups"))
    merged_groups = [holders.merge(group.transactions) for group, holders in groups]
    totals_df = analyze_groups(groups[:1], ["total_deposits_withdrawals"])[
        "total_deposits_withdrawals"
    ]
    assert not get_shuffled_columns(
        get_formatted_plan(merged_groups[0]), get_formatted_plan(totals_df)
    )
    assert [df.count() for df in merged_groups] == [798, 602]
    assert any(
        "_share" in columns
        for columns in get_shuffled_columns(get_formatted_plan(merged_groups[1]))
    )
    merged_df = merge_tables(tables)
    expected = analyze(merged_df) | enrich(merged_df)
    for name, df in run_batch(spark, inputs, outputs).items():
        assert texts(df) == texts(expected[name])


def test_batch_avoids_redundant_scans_of_transactions_and_classified_table(
    spark, stored, outputs, written_plans, queried_plans
):
    run_batch(spark, stored(), outputs)
    scans = get_scanned_columns(*written_plans, *queried_plans)
    # Transaction scans: count, write, sum and merge. Classified table scans: weekly counts and largest transactions.
    assert (
        sum(
            "transaction_date" in columns and "classification" not in columns
            for columns in scans
        )
        == 4
    )
    assert sum("classification" in columns for columns in scans) == 2


@pytest.mark.usefixtures("far_from_utc")
def test_shared_scans_match_merged_table_on_ties_duplicates_and_nulls(
    spark, stored, outputs
):
    inputs = stored(**EDGE_CASE_TABLES)
    merged_df = merge_tables(load_bank(spark, inputs))
    expected = analyze(merged_df) | enrich(merged_df)
    for name, df in run_batch(spark, inputs, outputs).items():
        assert texts(df) == texts(expected[name])


def test_multi_path_input_reads_and_validates_every_path(
    spark, stored, outputs, tmp_path
):
    paths = [
        stored(bank_transactions=rows)["transactions"]
        for rows in (TRANSACTIONS[:2], TRANSACTIONS[2:])
    ]
    inputs = stored() | {"transactions": paths}
    assert_reports(run_batch(spark, inputs, outputs))
    with pytest.raises(ValueError, match="would overwrite the input"):
        run_batch(spark, inputs, outputs | {"classified_data": paths[1]})
    with pytest.raises(FileNotFoundError, match="File not found: .*nowhere"):
        run_batch(
            spark,
            inputs | {"transactions": [*paths, str(tmp_path / "nowhere")]},
            outputs,
        )
    for invalid_paths in ([], [*paths, ""]):
        with pytest.raises(
            ValueError, match='Data path for "transactions" is not specified.'
        ):
            run_batch(spark, inputs | {"transactions": invalid_paths}, outputs)


def test_interrupted_run_leaves_tables_readable_and_completes_on_restart(
    spark, stored, outputs
):
    def interrupt_run(name):
        if name == "avg_transaction_per_customer":
            raise InterruptedError

    run_batch(spark, stored(bank_transactions=TRANSACTIONS[:1]), outputs)
    with pytest.raises(InterruptedError):
        run_batch(spark, stored(), outputs, on_written=interrupt_run)
    reports = load_reports(spark, outputs)
    assert dict(
        compute_control_totals(reports).drop("control_total").collect()
    ) == dict(zip(REPORTS, [4, 4, 2, 1, 1, 1]))
    assert texts(check_reports(reports)) == [
        "avg_transaction_per_customer 2 2 1 False",
        "largest_transactions 1 0 0 True",
        "total_balance_by_account_type 4 4 1 False",
        "total_deposits_withdrawals 4 4 1 False",
        "weekly_aggregates 1 0 0 True",
    ]
    assert_reports(run_batch(spark, stored(), outputs))


def test_empty_merge_preserves_existing_reports(spark, stored, outputs, tmp_path):
    run_batch(spark, stored(), outputs, reports=[*SUMMARIES])
    mtimes_before = get_file_mtimes(tmp_path)
    unmatched_inputs = stored(bank_transactions=TRANSACTIONS[5:])
    assert all(
        df.isEmpty()
        for df in run_batch(
            spark, unmatched_inputs, outputs, reports=[*SUMMARIES]
        ).values()
    )
    with pytest.raises(ValueError, match="Merged data is missing or empty."):
        run_batch(spark, unmatched_inputs, outputs)
    with pytest.raises(ValueError, match='DataFrame "accounts" is empty.'):
        run_batch(spark, stored(bank_accounts=[]), outputs)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_invalid_arguments_fail_before_any_write(spark, stored, outputs, tmp_path):
    inputs = stored()
    with pytest.raises(ValueError, match='Data path for "accounts" is not specified.'):
        run_batch(spark, inputs | {"accounts": ""}, outputs)
    with pytest.raises(FileNotFoundError, match="File not found: .*nowhere"):
        run_batch(spark, inputs | {"customers": str(tmp_path / "nowhere")}, outputs)
    with pytest.raises(
        ValueError, match='Export path for "largest_transactions" is not specified.'
    ):
        run_batch(spark, inputs, outputs | {"largest_transactions": None})
    with pytest.raises(ValueError, match="would overwrite the input"):
        run_batch(
            spark,
            inputs,
            outputs | {"classified_data": str(Path(inputs["accounts"]).parent)},
        )
    with pytest.raises(ValueError, match="Unknown reports"):
        run_batch(spark, inputs, outputs, reports=["weekly"])
    assert not get_file_mtimes(tmp_path)


def test_failure_is_logged_and_raised(spark, stored, outputs, caplog):
    with pytest.raises(PySparkException), caplog.at_level(logging.ERROR):
        run_batch(spark, stored(), outputs, "text", reports=["classified_data"])
    assert "The batch job failed." in caplog.messages


def test_journaled_run_reuses_counted_enrichments_for_export(
    spark, stored, outputs, tmp_path, written_plans, queried_plans
):
    reports = run_batch(spark, stored(), outputs, journal=str(tmp_path / "journal"))
    scans = get_scanned_columns(*written_plans, *queried_plans)
    # Transaction scans: count, write, sum, weekly counts, largest transactions and merge.
    assert (
        sum(
            "transaction_date" in columns and "classification" not in columns
            for columns in scans
        )
        == 6
    )
    assert not any("classification" in columns for columns in scans)
    assert_reports(reports)


def test_has_merged_rows_skips_join_when_customers_table_is_empty(spark, monkeypatch):
    monkeypatch.setattr(
        "tallymill.plans.merge.holder_copies",
        lambda _: pytest.fail("The tables were joined."),
    )
    assert not has_merged_rows(bank(spark, TRANSACTIONS, ACCOUNTS, []))


@pytest.mark.usefixtures("no_broadcasts", "small_tasks", "small_hot_keys")
def test_journal_row_counts_include_skewed_accounts_and_edge_cases(
    spark, stored, outputs, tmp_path
):
    table_rows = {
        name: [*rows, *EDGE_CASE_TABLES[name]]
        for name, rows in make_skewed_tables(crowd=300).items()
    }
    table_rows["bank_transactions"] += [
        ("0", "joint", "2020-03-01", "3.00", "fee")
    ] * 600
    inputs = stored(**table_rows)
    journal_path = str(tmp_path / "journal")
    merged_df = merge_tables(load_bank(spark, inputs)).checkpoint()
    expected = {
        name: texts(report)
        for name, report in (analyze(merged_df) | enrich(merged_df)).items()
    }
    reports = run_batch(spark, inputs, outputs, journal=journal_path)
    assert {name: texts(report) for name, report in reports.items()} == expected
    row_counts = [len(report) for report in expected.values()]
    assert dict(
        read_journal(spark, journal_path).select("stage", "row_count").collect()
    ) == {
        "load": sum(map(len, table_rows.values())),
        "transform": len(expected["classified_data"]),
        "analyze": sum(row_counts[:3]),
        "enrich": sum(row_counts[3:]),
        "export": sum(row_counts),
    }


def test_every_stage_is_logged_and_every_run_journaled(
    spark, stored, outputs, tmp_path, caplog
):
    journal_path = str(tmp_path / "journal")
    with caplog.at_level(logging.INFO, "tallymill.plans.journal"):
        run_batch(spark, stored(), outputs, journal=journal_path)
    stages = ("load", "transform", "analyze", "enrich", "export")
    assert caplog.messages == [
        f'Stage "{stage}" {event}.'
        for stage in stages
        for event in ("started", "completed")
    ]
    for overrides in ({"bank_customers": []}, {"bank_transactions": TRANSACTIONS[5:]}):
        with pytest.raises(ValueError):
            run_batch(spark, stored(**overrides), outputs, journal=journal_path)
    assert texts(read_journal(spark, journal_path)) == [
        "1 analyze completed 10 None None",
        "1 enrich completed 14 None None",
        "1 export completed 24 parquet None",
        "1 load completed 15 None None",
        "1 transform completed 7 None None",
        "2 load completed 12 None None",
        '2 transform failed None None ValueError: DataFrame "customers" is empty.',
        "3 analyze completed 0 None None",
        "3 enrich failed None None ValueError: Merged data is missing or empty.",
        "3 load completed 10 None None",
        "3 transform completed 0 None None",
    ]
