SELECT account_type, n AS transaction_count,
    amounts[(n * 25 + 99) // 100] AS p25, amounts[(n * 50 + 99) // 100] AS p50, amounts[(n * 75 + 99) // 100] AS p75,
    amounts[(n * 90 + 99) // 100] AS p90, amounts[(n * 99 + 99) // 100] AS p99
FROM (SELECT account_type, count(*) AS n, list(amount ORDER BY amount) AS amounts FROM merged GROUP BY ALL)
