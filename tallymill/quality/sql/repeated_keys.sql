-- Wrapping a value in a list makes null count as a value of its own.
SELECT *
FROM (
    SELECT 'transactions' AS table_name, transaction_id AS key_value, count(*) AS row_count,
        count(DISTINCT t) AS distinct_rows,
        concat_ws(',',
            if(count(DISTINCT [account_id]) > 1, 'account_id', NULL),
            if(count(DISTINCT [transaction_date]) > 1, 'transaction_date', NULL),
            if(count(DISTINCT [amount]) > 1, 'amount', NULL),
            if(count(DISTINCT [transaction_type]) > 1, 'transaction_type', NULL)) AS differing_columns
    FROM bank_transactions t GROUP BY transaction_id
    UNION ALL
    SELECT 'accounts', account_id, count(*), count(DISTINCT a),
        concat_ws(',',
            if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
            if(count(DISTINCT [account_type]) > 1, 'account_type', NULL),
            if(count(DISTINCT [balance]) > 1, 'balance', NULL))
    FROM bank_accounts a GROUP BY account_id
    UNION ALL
    SELECT 'customers', customer_id, count(*), count(DISTINCT c),
        concat_ws(',',
            if(count(DISTINCT [customer_name]) > 1, 'customer_name', NULL),
            if(count(DISTINCT [join_date]) > 1, 'join_date', NULL))
    FROM bank_customers c GROUP BY customer_id
)
WHERE key_value IS NOT NULL AND row_count > 1
