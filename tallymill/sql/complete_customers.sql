SELECT * FROM bank_customers WHERE COLUMNS(*) IS NOT NULL
