SELECT medium_from, high_above, classes.classification, count(amount) AS transaction_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (
    SELECT *, unnest(['low', 'medium', 'high']) AS classification
    FROM (SELECT *, unnest([1000, 2500, 10000]) AS high_above FROM (SELECT unnest([100, 250, 500]) AS medium_from))
) classes
LEFT JOIN merged ON classes.classification
    = CASE WHEN amount > high_above THEN 'high' WHEN amount >= medium_from THEN 'medium' ELSE 'low' END
GROUP BY ALL
