SELECT year_month, customer_id, rank() OVER (PARTITION BY year_month ORDER BY sum(amount) DESC)::INT AS deposit_rank,
    sum(amount)::DECIMAL(28, 2) AS total_deposit, count(*) AS deposit_count
FROM merged
WHERE lower(transaction_type) = 'deposit'
GROUP BY year_month, customer_id
QUALIFY deposit_rank <= 10
