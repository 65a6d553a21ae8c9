SELECT a.account_id, max(transaction_date) AS last_date, (DATE '2021-09-30' - last_date)::INT AS idle_days,
    max(balance) AS balance
FROM bank_accounts a
LEFT JOIN bank_transactions t ON t.account_id = a.account_id AND transaction_date <= DATE '2021-09-30'
WHERE a.account_id IS NOT NULL
GROUP BY a.account_id
HAVING last_date IS NULL OR idle_days >= 180
