SELECT 'transactions' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM complete_transactions) AS complete_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_transactions)) AS distinct_rows, count(*) > 0 AS passed
FROM bank_transactions
UNION ALL
SELECT 'accounts' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM complete_accounts) AS complete_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_accounts)) AS distinct_rows, count(*) > 0 AS passed
FROM bank_accounts
UNION ALL
SELECT 'customers' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM complete_customers) AS complete_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_customers)) AS distinct_rows, count(*) > 0 AS passed
FROM bank_customers
