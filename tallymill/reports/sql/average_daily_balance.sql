SELECT account_id, strftime(day, '%Y-%m') AS year_month,
    ((sign(sum(balance)) * ((abs(sum(balance) * 200)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(28, 0) * 0.01)
        ::DECIMAL(28, 2) AS avg_balance,
    min(balance)::DECIMAL(28, 2) AS min_balance, (count(*) FILTER (balance < 0))::INT AS overdrawn_days
FROM daily_balances
GROUP BY ALL
