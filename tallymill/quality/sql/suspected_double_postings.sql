SELECT account_id, transaction_date, amount, lower(transaction_type) AS transaction_type,
    count(DISTINCT transaction_id) AS id_count, min(transaction_id) AS least_id, max(transaction_id) AS greatest_id,
    (amount * (count(DISTINCT transaction_id) - 1))::DECIMAL(28, 2) AS excess_amount
FROM complete_transactions
WHERE lower(transaction_type) IN ('deposit', 'withdrawal')
GROUP BY 1, 2, 3, 4
HAVING id_count > 1
