SELECT account_id, year_month,
    sum(deposit)::DECIMAL(28, 2) AS total_deposit, sum(withdrawal)::DECIMAL(28, 2) AS total_withdrawal
FROM merged
GROUP BY ALL
