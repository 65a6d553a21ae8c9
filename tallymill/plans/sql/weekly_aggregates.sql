SELECT classification, weekofyear(transaction_date)::INT AS week_number, count(*) AS transaction_count
FROM merged
GROUP BY ALL
