WITH monthly AS (
    SELECT customer_id, date_trunc('month', transaction_date) AS first_day, arg_max(classification, amount) AS class
    FROM merged GROUP BY ALL
)
SELECT strftime(first_day, '%Y-%m') AS year_month, coalesce(earlier.class, 'none') AS from_class,
    coalesce(monthly.class, 'none') AS to_class, count(*) AS customer_count
FROM monthly
FULL JOIN (SELECT * REPLACE (first_day + INTERVAL 1 MONTH AS first_day) FROM monthly) earlier
    USING (customer_id, first_day)
GROUP BY ALL
