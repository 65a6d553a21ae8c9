SELECT strftime(transaction_date, '%Y-%m') AS year_month, count(*) AS row_count,
    count(*) FILTER (amount > 1000) AS high_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(*) FILTER (added) AS added_rows
FROM (
    SELECT *, false AS added FROM complete_transactions
    UNION ALL SELECT *, true FROM latest_messages ANTI JOIN bank_transactions USING (transaction_id)
) JOIN holders USING (account_id)
GROUP BY ALL
