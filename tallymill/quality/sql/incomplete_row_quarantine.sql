WITH checked AS (
    SELECT 'transactions' AS table_name, *, concat_ws(',',
        if(transaction_id IS NULL, 'transaction_id', NULL), if(account_id IS NULL, 'account_id', NULL),
        if(transaction_date IS NULL, 'transaction_date', NULL), if(amount IS NULL, 'amount', NULL),
        if(transaction_type IS NULL, 'transaction_type', NULL)) AS missing_columns
    FROM bank_transactions
    UNION ALL BY NAME
    SELECT 'accounts' AS table_name, *, concat_ws(',',
        if(account_id IS NULL, 'account_id', NULL), if(customer_id IS NULL, 'customer_id', NULL),
        if(account_type IS NULL, 'account_type', NULL), if(balance IS NULL, 'balance', NULL)) AS missing_columns
    FROM bank_accounts
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, *, concat_ws(',',
        if(customer_id IS NULL, 'customer_id', NULL), if(customer_name IS NULL, 'customer_name', NULL),
        if(join_date IS NULL, 'join_date', NULL)) AS missing_columns
    FROM bank_customers
)
SELECT * EXCLUDE (missing_columns), missing_columns FROM checked WHERE missing_columns <> ''
