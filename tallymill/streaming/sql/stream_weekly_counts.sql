SELECT classification, date_trunc('week', transaction_date)::DATE AS week_start,
    week(transaction_date)::INT AS week_number, count(*) AS transaction_count
FROM merged_messages
GROUP BY ALL
