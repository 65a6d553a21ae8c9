SELECT * FROM bank_accounts WHERE COLUMNS(*) IS NOT NULL
