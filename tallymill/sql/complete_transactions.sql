SELECT * FROM bank_transactions WHERE COLUMNS(*) IS NOT NULL
