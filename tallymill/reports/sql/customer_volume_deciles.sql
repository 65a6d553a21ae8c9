SELECT customer_id, volume, rank() OVER descending AS volume_rank,
    (1 + 10 * (rank() OVER descending - 1) // count(*) OVER ())::INT AS decile,
    (sum(volume) OVER descending)::DECIMAL(28, 2) AS cumulative_volume
FROM (SELECT customer_id, sum(amount)::DECIMAL(28, 2) AS volume FROM merged GROUP BY ALL)
WINDOW descending AS (ORDER BY volume DESC)
