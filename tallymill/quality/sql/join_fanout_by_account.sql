SELECT account_id, merged_rows // transaction_count AS copies, holder_count, transaction_count,
    merged_rows - transaction_count AS extra_rows, (merged_amount - raw_amount)::DECIMAL(28, 2) AS extra_amount
FROM (
    SELECT account_id, count(*) AS merged_rows, count(DISTINCT customer_id) AS holder_count,
        sum(amount) AS merged_amount
    FROM merged GROUP BY ALL
) JOIN (
    SELECT account_id, count(*) AS transaction_count, sum(amount) AS raw_amount FROM complete_transactions GROUP BY ALL
) USING (account_id)
WHERE merged_rows > transaction_count
