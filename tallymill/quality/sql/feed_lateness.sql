SELECT received_date, count(*) AS message_count, count(*) FILTER (lag > 0) AS late_count,
    count(*) FILTER (last_day(transaction_date) < last_day(received_date)) AS earlier_month_count,
    list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag, max(lag) AS max_lag
FROM (
    SELECT transaction_date, make_timestamp(epoch_us(received_at))::DATE AS received_date,
        (received_date - transaction_date)::INT AS lag
    FROM transaction_feed
    WHERE transaction_date IS NOT NULL
)
GROUP BY received_date
