SELECT account_id, strftime(transaction_date, '%Y-%m') AS year_month,
    sum(if(lower(transaction_type) = 'deposit', amount, 0))::DECIMAL(28, 2) AS total_deposit,
    sum(if(lower(transaction_type) = 'withdrawal', amount, 0))::DECIMAL(28, 2) AS total_withdrawal
FROM (
    SELECT * FROM complete_transactions ANTI JOIN latest_messages USING (transaction_id)
    UNION ALL SELECT * FROM latest_messages
) JOIN holders USING (account_id)
GROUP BY ALL
