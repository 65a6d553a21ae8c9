WITH centred AS (
    SELECT *, abs(amount::DECIMAL(19, 2) - median_amount) AS deviation
    FROM complete_transactions
    JOIN (
        SELECT account_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
        FROM complete_transactions GROUP BY account_id HAVING count(*) >= 10
    ) USING (account_id)
)
SELECT transaction_id, account_id, transaction_date, amount, median_amount,
    median_deviation::DECIMAL(19, 2) AS median_deviation
FROM centred
JOIN (
    SELECT account_id, list(deviation ORDER BY deviation)[(count(*) + 1) // 2] AS median_deviation
    FROM centred GROUP BY account_id
) USING (account_id)
WHERE median_deviation > 0 AND deviation > 10 * median_deviation
