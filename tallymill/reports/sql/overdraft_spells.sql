SELECT account_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
    min(balance)::DECIMAL(28, 2) AS lowest_balance, max(day) = DATE '2021-09-30' AS ongoing
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY account_id ORDER BY day))::INT AS spell
    FROM daily_balances WHERE balance < 0
)
GROUP BY account_id, spell
