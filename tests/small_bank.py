"""A synthetic bank dataset small enough to compute every expected result by hand."""

TRANSACTIONS = [
    ("1", "solo", "2023-01-01", "1000.01", "deposit"),
    ("2", "solo", "2023-01-31", "499.99", "WITHDRAWAL"),
    ("3", "solo", "2024-01-01", "-3.00", "fee"),
    ("4", "joint", "2024-01-02", "500.00", "Deposit"),
    ("5", "joint", "2024-12-30", "1000.00", " deposit "),
    ("6", "solo", "2024-01-02", None, "deposit"),
    ("7", "SOLO", "2024-01-02", "9000.00", "deposit"),
    ("8", "unheld", "2024-01-02", "9000.00", "deposit"),
]
ACCOUNTS = [
    ("solo", "ada", "checking", "10.00"),
    ("joint", "ada", "savings", "200.00"),
    ("joint", "bo", "savings", "200.00"),
    ("unheld", "undated", "savings", "1.00"),
]
CUSTOMERS = [
    ("ada", "Ada Quill", "2018-01-01"),
    ("bo", "Bo Tarn", "2019-05-05"),
    ("undated", "Cy Fenn", None),
]

TABLES = {
    "bank_transactions": TRANSACTIONS,
    "bank_accounts": ACCOUNTS,
    "bank_customers": CUSTOMERS,
}
