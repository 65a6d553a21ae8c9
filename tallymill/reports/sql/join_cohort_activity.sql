WITH members AS (
    SELECT customer_id, last_day(min(join_date)) AS cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM complete_customers GROUP BY customer_id
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, transaction_date)::INT AS months_since_join,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS active_share
FROM merged JOIN members USING (customer_id)
WHERE last_day(transaction_date) >= cohort
GROUP BY 1, 2, cohort_size
