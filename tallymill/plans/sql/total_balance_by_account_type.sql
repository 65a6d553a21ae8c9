SELECT account_type, year_month, sum(balance)::DECIMAL(28, 2) AS total_balance FROM merged GROUP BY ALL
