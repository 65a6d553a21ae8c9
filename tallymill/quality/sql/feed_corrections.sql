WITH versions AS (
    SELECT * FROM complete_messages
    UNION ALL BY NAME
    SELECT * FROM complete_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY transaction_date DESC, account_id DESC, amount DESC, transaction_type DESC
    ) = 1
), steps AS (
    SELECT *, lag(versions) OVER (PARTITION BY transaction_id ORDER BY received_at NULLS FIRST, delivery_id) AS earlier
    FROM versions
)
SELECT delivery_id, received_at, transaction_id,
    concat_ws(',',
        if(account_id <> earlier.account_id, 'account_id', NULL),
        if(transaction_date <> earlier.transaction_date, 'transaction_date', NULL),
        if(amount <> earlier.amount, 'amount', NULL),
        if(transaction_type <> earlier.transaction_type, 'transaction_type', NULL)
    ) AS changed_columns,
    earlier.delivery_id AS corrected_delivery_id, earlier.amount AS old_amount, amount AS new_amount
FROM steps
WHERE changed_columns <> ''
