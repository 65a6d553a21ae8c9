"""A small synthetic banking dataset with a high rate of edge cases.

It includes widespread nulls, a skewed account key, many duplicate rows, ties in every sort order, boundary values,
and deliberately malformed CSV lines.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import write_data_folder

ACCOUNT_IDS = [f"a{i}" for i in range(14)] + ["A1", "a1 ", ""]
CUSTOMER_IDS = [f"c{i}" for i in range(12)] + ["C1", "", "cé", "c\U0001f33f", "cＡ"]
ACCOUNT_TYPES = ["checking", "checking", "savings", "Savings", ""]
TRANSACTION_TYPES = (
    ["deposit"] * 5
    + ["withdrawal"] * 5
    + ["DEPOSIT", "Withdrawal", " deposit ", "deposit\n", "fee", ""]
)
AMOUNTS = [
    "499.99",
    "500.00",
    "1000.00",
    "1000.01",
    "100.00",
    "250.00",
    "2500.00",
    "10000.00",
    "0.00",
    "0.01",
]
AMOUNTS += ["20.00"] * 6 + ["-20.00", "-20.00", "-500.00", "99999999999999.99"]
EDGE_DATES = [
    "1970-01-01",
    "2099-12-31",
    "2019-10-01",
    "2019-12-30",
    "2020-02-29",
    "2021-01-03",
    "2021-09-30",
]
NAMES = [
    "Ada Quill",
    "ADA  QUILL ",
    "Ada Quil",
    "Aad Quill",
    "Adé Quill",
    "Adé Quill",
    "Al",
    "B",
    " ",
    "",
]
NAMES += ["Ada \U0001f33fuill", "Quill, Ada", 'Bo "Red" Tarn']


class _BankDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def with_nulls(self, *values):
        return tuple(None if self.random.random() < 0.05 else value for value in values)

    def account_id(self):
        return "a0" if self.random.random() < 0.4 else self.pick(ACCOUNT_IDS)

    def money(self):
        return (
            self.pick(AMOUNTS)
            if self.random.random() < 0.6
            else f"{self.random.lognormvariate(5, 2):.2f}"
        )

    def day(self):
        mid_month_date = date(2020, self.random.randint(1, 12), 15)
        random_date = date(2019, 9, 1) + timedelta(days=self.random.randrange(800))
        return str(
            self.random.choices(
                [mid_month_date, random_date, self.pick(EDGE_DATES)], [10, 9, 1]
            )[0]
        )

    def instant(self):
        start = self.pick(
            [
                datetime(2021, 10, 31, 20),
                datetime(2021, 11, 7, 20),
                datetime(2022, 1, 31),
            ]
        )
        return str(
            start
            + timedelta(
                minutes=30 * self.random.randrange(24),
                microseconds=self.pick([0, 0, 0, 1]),
            )
        )

    def transaction(self, min_id, max_id):
        numeric_id = self.random.randint(min_id, max_id)
        id_variants = [
            str(numeric_id),
            f"{numeric_id:012}",
            f"MAN-{numeric_id}",
            str(numeric_id * 10**14),
            "9" * 19,
        ]
        transaction_id = self.random.choices(id_variants, [90, 3, 3, 3, 1])[0]
        return self.with_nulls(
            transaction_id,
            self.account_id(),
            self.day(),
            self.money(),
            self.pick(TRANSACTION_TYPES),
        )

    def account(self, account_id):
        return self.with_nulls(
            account_id, self.pick(CUSTOMER_IDS), self.pick(ACCOUNT_TYPES), self.money()
        )

    def change(self, change_id):
        change_type = self.pick(
            ["open", "update", "update", "update", "close", "Close"]
        )
        account_id = self.pick(
            [self.account_id(), self.account_id(), f"new{self.random.randrange(6)}"]
        )
        state = self.with_nulls(
            account_id,
            self.pick(["c0", "c0", "c1"]),
            "checking",
            self.pick(["5.00", "-7.00"]),
        )
        return (change_id, self.instant(), change_type, *state)

    def csv_lines(self, table, rows):
        def format_field(value):
            text = (
                value
                if self.random.random() > 0.04
                else self.pick(["n/a", "1,080.005", "2021-11-31", "7" * 20])
            )
            text = (text or "").replace("\n", "")
            must_quote = "," in text or '"' in text
            return (
                '"' + text.replace('"', '""') + '"'
                if must_quote or self.random.random() < 0.1
                else text
            )

        def format_line(row):
            fields = [format_field(value) for value in row]
            return ",".join(
                self.random.choices(
                    [fields, fields[:-2], [*fields, "extra"]], [18, 1, 1]
                )[0]
            )

        file_names = [f"{table} 1+1=%2.csv", f"_{table}.csv", f"{table}-février.csv"]
        headers = ["id,other,names", "", "x"]
        return [
            (file_name, line_number, text)
            for file_index, (file_name, header) in enumerate(zip(file_names, headers))
            for line_number, text in enumerate(
                [
                    header,
                    *map(format_line, rows[file_index::3]),
                    "",
                    ",,,,",
                    "#1",
                    header,
                ],
                start=1,
            )
        ]


def write_edge_case_bank(folder, seed=7):
    generator = _BankDataGenerator(seed)
    transactions = [generator.transaction(1, 1500) for _ in range(1500)]
    transactions += [("77", "a0", "2020-03-15", "20.00", "deposit")] * 900
    transactions += [
        (
            f"rent-{account}-{month}",
            account,
            f"2021-{month:02}-30",
            "640.00",
            "Withdrawal",
        )
        for account in ("a1", "a2")
        for month in range(3, 10)
    ]
    generator.random.shuffle(transactions)
    accounts = [
        generator.account(generator.pick(ACCOUNT_IDS[:-3] + ["", "idle"]))
        for _ in range(22)
    ]
    accounts += [("a0", "c0", "checking", "-5.00")] * 2 + [
        ("unused", "nobody", "savings", "1.00")
    ]
    accounts += [("a13", "copied", "savings", "9.00")]
    join_dates = ["2020-03-15", "2020-03-15", "2018-01-01", "1970-01-01"]
    customers = [
        generator.with_nulls(
            generator.pick(CUSTOMER_IDS),
            generator.pick(NAMES),
            generator.pick(join_dates),
        )
        for _ in range(30)
    ]
    customers += [("c0", "Ada Quill", "2020-03-15")] + [
        ("copied", "Cy Fenn", "2019-01-01")
    ] * 110
    messages = [generator.transaction(1350, 1650) for _ in range(350)] + [
        ("77", "a1", "2020-04-15", "20.00", "deposit")
    ]
    messages += [("rent-a1-10", "a1", "2021-10-29", "640.00", "withdrawal")]
    messages += generator.random.choices(messages, k=60)
    changes = [generator.change(change_id) for change_id in range(250)]
    return write_data_folder(
        folder,
        bank_transactions=transactions,
        bank_accounts=accounts,
        bank_customers=customers,
        transaction_feed=[
            (i, generator.instant(), *message) for i, message in enumerate(messages)
        ],
        account_changes=changes + changes[:30],
        transactions_csv=generator.csv_lines("transactions", messages[20:]),
        accounts_csv=generator.csv_lines(
            "accounts", accounts[2:] + [("new1", "c1", "savings", "3.00")]
        ),
        customers_csv=generator.csv_lines("customers", customers),
    )
