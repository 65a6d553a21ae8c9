"""Test quality checks and reports on small synthetic datasets against hand-computed results for boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tallymill.catalog import QUERIES
from tallymill.quality.volumes import daily_volume_check
from tests.small_bank import ACCOUNTS, CUSTOMERS, TABLES, TRANSACTIONS
from tests.support import assert_declared_columns, texts, write_data_folder


def parse_transactions(*lines):
    """Parse `id account date amount type` lines into transaction rows."""
    return [tuple(line.split()) for line in lines]


def messages(*lines):
    """Build feed messages from transaction lines, with one message arriving per day."""
    return [
        (sequence, f"2021-11-{sequence:02}", *row)
        for sequence, row in enumerate(parse_transactions(*lines), 1)
    ]


def make_monthly_deposits(account, day, months=(7, 8, 9)):
    return parse_transactions(
        *(
            f"{account}{month}-{day} {account} 2021-{month:02}-{day:02} 9.00 deposit"
            for month in months
        )
    )


def make_csv_export(*lines):
    """Build the numbered lines of a CSV export, prepending a header."""
    return [
        ("export.csv", line_number, line)
        for line_number, line in enumerate(("header", *lines), 1)
    ]


CHANGE_LOG = [
    (1, "2021-11-02", "update", "solo", "ada", "savings", "7.00"),
    (2, "2021-11-02", "update", "solo", "ada", "savings", "8.00"),
    (3, "2021-11-30T23:59:59", "close", "joint", None, None, None),
    (4, "2021-10-31T23:59:59", "update", "joint", "ada", "savings", "50.00"),
]

THREE_HOLDER_TABLES = {
    "bank_accounts": [
        *ACCOUNTS,
        ("joint", "cy", "savings", "200.00"),
        ("joint", "cy", "savings", "5.00"),
    ],
    "bank_customers": [*CUSTOMERS, ("cy", "Cy Fenn", "2019-01-01")],
    "bank_transactions": parse_transactions(
        "1 joint 2021-01-31 100.00 deposit",
        "2 joint 2021-02-01 -0.05 withdrawal",
        "3 solo 2021-01-01 1.00 deposit",
    ),
}

# Maps each query to its overrides of the small bank tables and its expected rows (excluding timestamps).
EXAMPLES = {
    "missed_recurring_payments": (
        {
            "bank_transactions": [
                *(
                    row
                    for account in ("twice", "both_early")
                    for day in (1, 15)
                    for row in make_monthly_deposits(account, day)
                ),
                *(
                    row
                    for account in ("moved", "corrected", "taken_back")
                    for row in make_monthly_deposits(account, 5)
                ),
                *make_monthly_deposits("late", 30, (7, 8)),
                *make_monthly_deposits("ended", 5, (6, 7, 8)),
            ],
            "transaction_feed": messages(
                "a twice 2021-10-01 9.00 deposit",
                "b both_early 2021-10-01 9.00 deposit",
                "c both_early 2021-10-02 9.00 deposit",
                "d late 2021-09-30 9.00 deposit",
                "e moved 2021-10-31 9.00 deposit",
                "f corrected 2021-10-05 9.00 deposit",
                "f corrected 2021-10-05 9.50 deposit",
                "taken_back8-5 taken_back 2021-08-05 1.00 deposit",
            ),
        },
        [
            "corrected deposit 9.00 2021-07-05 2021-09-05 3 2021-10-05",
            "late deposit 9.00 2021-07-30 2021-09-30 3 2021-10-30",
            "twice deposit 9.00 2021-07-15 2021-09-15 3 2021-10-15",
        ],
    ),
    "repaired_transactions": (
        {
            "bank_accounts": [*ACCOUNTS, ("JOINT", "bo", "savings", "1.00")],
            "bank_transactions": [
                ("1", " Solo ", None, None, "DEPOSIT"),
                ("2", "JOINT", None, None, " Depost"),
                ("3", "NOBODY", None, None, "dpost"),
                ("4", "SOLO", None, None, "withdrawl"),
            ],
        },
        [
            "1 solo None None DEPOSIT account_id",
            "2 JOINT None None deposit transaction_type",
            "3 NOBODY None None dpost ",
            "4 solo None None withdrawal account_id,transaction_type",
        ],
    ),
    "feed_corrections": (
        {
            "transaction_feed": messages(
                "1 solo 2023-01-01 7.00 deposit",
                "1 solo 2023-01-01 7.00 deposit",
                "1 joint 2023-01-01 7.00 fee",
                "3 solo 2024-01-01 -3.00 fee",
                "new solo 2023-01-01 7.00 deposit",
            )
        },
        ["1 1 amount None 1000.01 7.00", "3 1 account_id,transaction_type 2 7.00 7.00"],
    ),
    "restated_months": (
        {
            "bank_transactions": parse_transactions(
                "1 solo 2021-08-31 5.00 deposit", "2 solo 2021-07-01 4.00 deposit"
            ),
            "transaction_feed": messages(
                "1 solo 2021-10-01 5.00 deposit",
                "2 solo 2021-07-02 4.00 deposit",
                "3 joint 2021-09-30 2.00 withdrawal",
            ),
        },
        ["2021-08 1 -5.00 0.00", "2021-09 1 0.00 4.00"],
    ),
    "household_monthly_flows": (
        THREE_HOLDER_TABLES,
        ["ada 2021-01 2 2 101.00 0.00", "ada 2021-02 1 1 0.00 -0.05"],
    ),
    "apportioned_customer_flows": (
        THREE_HOLDER_TABLES,
        ["ada 2 1 34.34 -0.03", "bo 1 1 33.33 -0.01", "cy 1 1 33.33 -0.01"],
    ),
    "customer_households": (
        THREE_HOLDER_TABLES,
        ["ada ada 3 2", "bo ada 3 2", "cy ada 3 2", "undated undated 1 1"],
    ),
    "join_fanout_by_account": (THREE_HOLDER_TABLES, ["joint 4 3 2 6 299.85"]),
    "repeated_keys": (THREE_HOLDER_TABLES, ["accounts joint 4 4 customer_id,balance"]),
    "balance_by_type_once_per_account": (
        THREE_HOLDER_TABLES,
        [
            "checking 2021-01 1 10.00",
            "savings 2021-01 1 200.00",
            "savings 2021-02 1 200.00",
        ],
    ),
    "overdraft_spells": (
        {
            "bank_accounts": [("solo", "ada", "checking", "-0.01")],
            "bank_transactions": parse_transactions(
                "1 solo 2021-09-01 30.00 withdrawal",
                "2 solo 2021-09-03 20.00 deposit",
                "3 solo 2021-09-05 10.00 deposit",
                "4 solo 2021-09-30 0.01 withdrawal",
            ),
        },
        [
            "solo 2021-09-01 2021-09-04 4 -30.00 False",
            "solo 2021-09-30 2021-09-30 1 -0.01 True",
        ],
    ),
    "export_drift_check": (
        {
            "bank_transactions": parse_transactions(
                *(f"1 a 2021-01-01 {amount} fee" for amount in (1, 2, 3, 4))
            ),
            "transactions_csv": [
                ("t.csv", n, line)
                for n, line in enumerate(["", ",,,4,fee", ",,,400,Fee", ","], 1)
            ],
        },
        [
            "account_type 4 0 0 0 None",
            "amount 4 2 0 1 0.75",
            "balance 4 0 0 0 None",
            "transaction_type 4 2 0 1 0.5",
        ],
    ),
    "row_loss_by_month": (
        {},
        [
            "2023-01 kept 2 1500.00",
            "2024-01 incomplete_customer 1 9000.00",
            "2024-01 incomplete_transaction 1 0.00",
            "2024-01 kept 2 497.00",
            "2024-01 unknown_account 1 9000.00",
            "2024-12 kept 1 1000.00",
        ],
    ),
    "unrecognized_transaction_types": (
        {},
        ["2024-01 fee 1 -3.00 None", "2024-12  deposit  2 2000.00 deposit"],
    ),
    "top_customers_per_month": (
        {},
        ["2023-01 ada 1 1000.01 1", "2024-01 ada 1 500.00 1", "2024-01 bo 1 500.00 1"],
    ),
    "amount_percentiles": (
        {},
        [
            "checking 3 -3.00 499.99 1000.01 1000.01 1000.01",
            "savings 4 500.00 500.00 1000.00 1000.00 1000.00",
        ],
    ),
    "customer_overview": (
        {},
        [
            "ada 2018-01-01 2 210.00 5 1 1500.01 499.99 2024-12-30",
            "bo 2019-05-05 1 200.00 2 0 500.00 0.00 2024-12-30",
        ],
    ),
    "transactions_before_joining": (
        {
            "bank_transactions": parse_transactions(
                "1 joint 2019-05-04 3.00 fee", "2 joint 2019-05-05 4.00 fee"
            )
        },
        ["bo 2019-05-05 1 3.00 2019-05-04 1"],
    ),
    "transaction_id_gaps": (
        {
            "bank_transactions": [
                *TRANSACTIONS,
                *(
                    (txn_id, *[None] * 4)
                    for txn_id in ("0010", "14", "MAN-12", "9" * 19)
                ),
            ]
        },
        ["11 13 3", "9 9 1"],
    ),
    "suspected_double_postings": (
        {
            "bank_transactions": TRANSACTIONS * 2
            + parse_transactions("10 solo 2023-01-31 499.99 withdrawal")
        },
        ["solo 2023-01-31 499.99 withdrawal 2 10 2 499.99"],
    ),
    "running_net_flow": (
        {
            "bank_transactions": parse_transactions(
                "10 a 2021-01-01 1.00 withdrawal", *["9 a 2021-01-01 5.00 deposit"] * 2
            )
        },
        [
            "a 10 2021-01-01 -1.00 9.00",
            "a 9 2021-01-01 5.00 10.00",
            "a 9 2021-01-01 5.00 10.00",
        ],
    ),
    "rolling_30_day_flows": (
        {
            "bank_transactions": parse_transactions(
                "1 a 2021-01-01 8 deposit",
                "2 a 2021-01-30 2 fee",
                "3 a 2021-01-31 1 deposit",
            )
        },
        [
            "a 2021-01-01 1 8.00 0.00 8.00",
            "a 2021-01-30 2 8.00 0.00 8.00",
            "a 2021-01-31 2 1.00 0.00 2.00",
        ],
    ),
    "recurring_payments": (
        {
            "bank_transactions": make_monthly_deposits("a", 5, (1, 2, 2, 3, 5, 6))
            + make_monthly_deposits("a", 6, (4,))
        },
        ["a deposit 9.00 2021-01-05 2021-03-05 3"],
    ),
    "reversal_matching": (
        {
            "bank_transactions": parse_transactions(
                "1 a 2021-01-01 5.00 deposit",
                "2 a 2021-03-02 -5.00 DEPOSIT",
                "3 a 2021-03-03 -5.00 deposit",
            )
        },
        ["2 a 2021-03-02 -5.00 1 2021-01-01", "3 a 2021-03-03 -5.00 None None"],
    ),
    "dormant_accounts": (
        {
            "bank_transactions": parse_transactions(
                "1 solo 2021-04-03 1.00 fee", "2 joint 2021-04-04 1.00 fee"
            )
        },
        ["solo 2021-04-03 180 10.00", "unheld None None 1.00"],
    ),
    "feed_lateness": (
        {
            "transaction_feed": messages(
                "1 a 2021-10-31 1 fee", "2 a 2021-11-01 1 fee", "3 a 2021-11-04 1 fee"
            )
        },
        ["2021-11-01 1 1 1 1 1", "2021-11-02 1 1 0 1 1", "2021-11-03 1 0 0 -1 -1"],
    ),
    "table_row_counts": (
        {"bank_transactions": [*TRANSACTIONS, TRANSACTIONS[0]], "bank_customers": []},
        ["accounts 4 4 4 True", "customers 0 0 0 False", "transactions 9 8 8 True"],
    ),
    "orphan_keys": (
        {
            "bank_accounts": [
                *ACCOUNTS,
                ("idle", "ghost", "savings", None),
                (None, "ghost", None, None),
            ],
            "bank_customers": [*CUSTOMERS, ("lone", None, None)],
        },
        [
            "customer_without_account lone 1",
            "unknown_account SOLO 1",
            "unknown_customer ghost 2",
            "unused_account idle 1",
        ],
    ),
    "merged_data_keep_unmatched": (
        {"bank_transactions": [TRANSACTIONS[0], *TRANSACTIONS[5:]]},
        [
            "1 solo 2023-01-01 1000.01 deposit ada checking 10.00 Ada Quill 2018-01-01 matched",
            "7 SOLO 2024-01-02 9000.00 deposit None None None None None no_account",
            "8 unheld 2024-01-02 9000.00 deposit undated savings 1.00 None None no_customer",
        ],
    ),
    "rank_in_class": (
        {},
        [
            "high 1 1 solo ada 1000.01",
            "low 1 2 solo ada 499.99",
            "low 2 3 solo ada -3.00",
            "medium 1 5 joint ada 1000.00",
            "medium 2 5 joint bo 1000.00",
            "medium 3 4 joint ada 500.00",
            "medium 4 4 joint bo 500.00",
        ],
    ),
    "customer_volume_deciles": (
        {},
        ["ada 2997.00 1 1 2997.00", "bo 1500.00 2 6 4497.00"],
    ),
    "join_cohort_activity": (
        {
            "bank_customers": [*CUSTOMERS, ("idle", "Di Moor", "2019-05-31")],
            "bank_transactions": parse_transactions(
                "1 joint 2019-04-30 1.00 fee", "2 joint 2019-05-01 1.00 fee"
            ),
        },
        ["2018-01 15 1 1 1.0", "2018-01 16 1 1 1.0", "2019-05 0 1 2 0.5"],
    ),
    "customer_class_migration": (
        {
            "bank_transactions": parse_transactions(
                "1 solo 2021-12-31 499.99 fee",
                "2 joint 2022-01-01 500.00 fee",
                "3 solo 2022-01-31 1000.01 fee",
            )
        },
        [
            "2021-12 none low 1",
            "2022-01 low high 1",
            "2022-01 none medium 1",
            "2022-02 high none 1",
            "2022-02 medium none 1",
        ],
    ),
    "weekly_trend_by_class": (
        {
            "bank_transactions": parse_transactions(
                "1 solo 2020-01-05 1 x",
                "2 joint 2021-01-03 2 x",
                "3 solo 2021-01-04 5 x",
            )
        },
        [
            "low 2020 1 2019-12-30 1 1.00 0 0",
            "low 2020 53 2020-12-28 2 4.00 0 0",
            "low 2021 1 2021-01-04 1 5.00 2 1",
        ],
    ),
    "flow_subtotals": (
        {
            "bank_transactions": parse_transactions(
                "1 solo 2021-01-01 5.00 deposit", "2 joint 2021-01-31 3.00 withdrawal"
            )
        },
        [
            f"{account_type} {classification} {month} {metrics}"
            for account_type, metrics in (
                (None, "3 2 5.00 6.00"),
                ("checking", "1 1 5.00 0.00"),
                ("savings", "2 2 0.00 6.00"),
            )
            for classification in (None, "low")
            for month in ("2021-01", None)
        ],
    ),
    "csv_reject_report": (
        {
            "customers_csv": make_csv_export(
                'ada,"Quill, Ada",2018-01-01', "bo,Bo", "cy,Cy,2021-11-31,x", " "
            )
        },
        [
            "customers export.csv 3 too_few_fields bo,Bo",
            "customers export.csv 4 bad_date cy,Cy,2021-11-31,x",
            "customers export.csv 4 too_many_fields cy,Cy,2021-11-31,x",
        ],
    ),
    "account_snapshot_diff": (
        {
            "accounts_csv": make_csv_export(
                *["solo,ada,checking,10"] * 2,
                "joint,ada,savings,200.00",
                "new,bo,savings,n/a",
            )
        },
        [
            "joint changed 2 1 200.00 200.00",
            "new added 0 1 None None",
            "unheld removed 1 0 1.00 None",
        ],
    ),
    "feed_export_reconciliation": (
        {
            "transaction_feed": messages(
                "1 a 2021-10-01 1 fee",
                "1 a 2021-10-01 2 fee",
                "2 a 2021-10-01 3 fee",
                "3 a 2021-10-01 4 fee",
            ),
            "transactions_csv": make_csv_export(
                "1,a,2021-10-01,1,fee", "2,a,2021-10-01,3,FEE", "4,a,2021-10-01,5,fee"
            ),
        },
        ["1 differs 2.00 1.00", "3 only_feed 4.00 None", "4 only_export None 5.00"],
    ),
    "feed_with_account_as_of": (
        {
            "account_changes": CHANGE_LOG,
            "transaction_feed": messages(
                "1 solo 2021-10-01 1 x",
                "2 solo 2021-10-01 2 x",
                "3 joint 2021-10-01 3 x",
            ),
        },
        [
            "1 solo 1.00 None None None None",
            "2 solo 2.00 2 update savings 8.00",
            "3 joint 3.00 4 update savings 50.00",
        ],
    ),
    "month_end_balance_by_type": (
        {"account_changes": CHANGE_LOG},
        [
            "2021-10 checking 1 10.00",
            "2021-10 savings 2 51.00",
            "2021-11 savings 2 9.00",
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected examples concurrently, since no single example saturates Spark."""

    def run_example(name, data_dir):
        result = QUERIES[name](
            spark, write_data_folder(data_dir, **TABLES | EXAMPLES[name][0])
        )
        assert_declared_columns(name, result)
        return texts(result.drop("received_at"))

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_an_example
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_an_example(results, name):
    assert results[name].result() == EXAMPLES[name][1]


def test_daily_volume_check_flags_missing_and_duplicate_loads_but_not_paydays_or_weekends(
    spark, tmp_path
):
    rows = []
    for day in (date(2019, 10, 1) + timedelta(days=offset) for offset in range(731)):
        count = (40 if day.weekday() >= 5 else 100) + (200 if day.day in (1, 25) else 0)
        ids = [f"{day}/{index}" for index in range(count)]
        # Inject faults: a Sunday loaded twice, a day reloaded with new IDs, a missing day, and missing salary payments.
        faults = {
            "2020-03-08": ids * 2,
            "2020-06-10": ids + [f"{txn_id}+" for txn_id in ids],
            "2020-09-15": [],
        }
        faults["2021-02-25"] = ids[:100]
        rows += [
            (txn_id, "solo", day, None, None) for txn_id in faults.get(str(day), ids)
        ]
    daily_volumes = daily_volume_check(
        spark, write_data_folder(tmp_path, bank_transactions=rows)
    )
    assert texts(daily_volumes.where("alert IS NOT NULL")) == [
        "2020-03-08 80 40 40 repeated",
        "2020-06-10 200 200 100 high",
        "2020-09-15 0 0 100 low",
        "2021-02-25 100 100 300 low",
    ]
