SELECT customer_id, join_date, count(*) AS early_count, sum(amount)::DECIMAL(28, 2) AS early_amount,
    min(transaction_date) AS first_date, (join_date - min(transaction_date))::INT AS days_early
FROM merged
WHERE transaction_date < join_date
GROUP BY customer_id, join_date
