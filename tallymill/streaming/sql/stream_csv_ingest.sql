SELECT * FROM exported_transactions
