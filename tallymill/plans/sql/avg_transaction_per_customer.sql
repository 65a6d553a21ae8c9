-- DuckDB divides decimals as doubles, so the mean is rounded in whole millionths.
SELECT customer_id,
    ((sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)))::DECIMAL(22, 0) * 0.000001)::DECIMAL(22, 6)
        AS avg_transaction_amount
FROM (SELECT customer_id, (sum(amount) * 100)::HUGEINT AS cents, count(*) AS n FROM merged GROUP BY ALL)
