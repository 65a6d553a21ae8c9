WITH calendar AS (
    SELECT account_id, strftime(unnest(generate_series(
        date_trunc('month', min(transaction_date)), max(transaction_date)::TIMESTAMP, INTERVAL 1 MONTH
    )), '%Y-%m') AS year_month
    FROM postings GROUP BY account_id
), monthly AS (
    SELECT account_id, year_month, count(amount) AS transaction_count,
        coalesce(sum(deposit), 0)::DECIMAL(28, 2) AS total_deposit,
        coalesce(sum(withdrawal), 0)::DECIMAL(28, 2) AS total_withdrawal
    FROM calendar
    LEFT JOIN (SELECT *, strftime(transaction_date, '%Y-%m') AS year_month FROM postings) USING (account_id, year_month)
    GROUP BY ALL
)
SELECT account_id, year_month, transaction_count,
    (sum(total_deposit - total_withdrawal) OVER so_far - total_deposit + total_withdrawal)::DECIMAL(28, 2)
        AS opening_net,
    total_deposit, total_withdrawal, (sum(total_deposit - total_withdrawal) OVER so_far)::DECIMAL(28, 2) AS closing_net
FROM monthly
WINDOW so_far AS (PARTITION BY account_id ORDER BY year_month)
