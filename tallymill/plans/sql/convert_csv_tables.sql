SELECT 'transactions' AS table_name, * EXCLUDE (file_name) FROM exported_transactions
UNION ALL BY NAME SELECT 'accounts' AS table_name, * FROM exported_accounts
UNION ALL BY NAME SELECT 'customers' AS table_name, * FROM exported_customers
