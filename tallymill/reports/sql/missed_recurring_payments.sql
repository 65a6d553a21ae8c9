WITH known AS (
    SELECT * REPLACE (lower(transaction_type) AS transaction_type)
    FROM (
        SELECT * FROM complete_transactions ANTI JOIN latest_messages USING (transaction_id)
        UNION ALL SELECT * FROM latest_messages
    )
    WHERE lower(transaction_type) IN ('deposit', 'withdrawal') AND amount > 0
), paid AS (
    SELECT DISTINCT account_id, transaction_type, amount, transaction_date
    FROM known WHERE transaction_date <= '2021-09-30'
    QUALIFY date_diff('month', transaction_date, DATE '2021-10-01') = dense_rank() OVER (
        PARTITION BY account_id, transaction_type, amount, day(transaction_date) ORDER BY transaction_date DESC
    )
), due AS (
    SELECT account_id, transaction_type, amount, min(transaction_date) AS first_date,
        max(transaction_date) AS last_date, count(*)::INT AS month_count,
        (last_date + INTERVAL 1 MONTH)::DATE AS due_date
    FROM paid GROUP BY account_id, transaction_type, amount, day(transaction_date) HAVING count(*) >= 3
), meetings AS (
    SELECT due.*, transaction_id, abs(transaction_date - due_date) AS distance,
        rank() OVER (
            PARTITION BY account_id, transaction_type, amount, transaction_date ORDER BY distance, due_date
        ) = 1 AS is_nearest
    FROM due LEFT JOIN (SELECT * FROM known WHERE strftime(transaction_date, '%Y-%m') = '2021-10')
    USING (account_id, transaction_type, amount)
)
SELECT account_id, transaction_type, amount, first_date, last_date, month_count, due_date
FROM meetings
GROUP BY 1, 2, 3, 4, 5, 6, 7
QUALIFY count(DISTINCT transaction_id) < row_number() OVER (
    PARTITION BY account_id, transaction_type, amount ORDER BY bool_or(is_nearest) DESC, min(distance), due_date
)
