SELECT account_type, year_month, count(*) AS account_count, sum(balance)::DECIMAL(28, 2) AS total_balance
FROM (SELECT account_type, year_month, account_id, max(balance) AS balance FROM merged GROUP BY ALL)
GROUP BY ALL
