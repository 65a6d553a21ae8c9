WITH weeks AS (
    SELECT classification, isoyear(transaction_date)::INT AS iso_year, week(transaction_date)::INT AS week_number,
        date_trunc('week', transaction_date)::DATE AS week_start, count(*) AS transaction_count,
        sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM merged GROUP BY ALL
)
SELECT w.*, coalesce(p.transaction_count, 0) AS previous_week_count,
    coalesce(y.transaction_count, 0) AS previous_year_count
FROM weeks w
LEFT JOIN weeks p ON p.classification = w.classification AND p.week_start = w.week_start - 7
LEFT JOIN weeks y ON y.classification = w.classification AND y.iso_year = w.iso_year - 1
    AND y.week_number = w.week_number
