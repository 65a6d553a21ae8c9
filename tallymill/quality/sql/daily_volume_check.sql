WITH days AS (
    SELECT day::DATE AS transaction_date, count(bank_transactions.transaction_date) AS row_count,
        count(transaction_id) AS with_id, count(DISTINCT transaction_id) AS distinct_ids
    FROM generate_series(DATE '2019-10-01', DATE '2021-09-30', INTERVAL 1 DAY) calendar(day)
    LEFT JOIN bank_transactions ON bank_transactions.transaction_date = day::DATE
    GROUP BY day
), weekly AS (
    SELECT *, quantile_disc(row_count, 0.5) OVER (
        PARTITION BY dayofweek(transaction_date) ORDER BY transaction_date ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING
    ) AS by_weekday
    FROM days
)
SELECT transaction_date, row_count, distinct_ids,
    greatest(0, by_weekday + quantile_disc(row_count - by_weekday, 0.5) OVER (
        PARTITION BY day(transaction_date) ORDER BY transaction_date ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING
    )) AS usual_count,
    CASE WHEN with_id > distinct_ids * 1.6::DOUBLE AND with_id - distinct_ids > 4 * sqrt(with_id) THEN 'repeated'
        WHEN usual_count > row_count * 1.6::DOUBLE AND usual_count - row_count > 4 * sqrt(usual_count) THEN 'low'
        WHEN row_count > usual_count * 1.6::DOUBLE AND row_count - usual_count > 4 * sqrt(row_count) THEN 'high'
    END AS alert
FROM weekly
