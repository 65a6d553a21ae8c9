WITH calendar AS (
    SELECT account_id, max(balance) AS stated,
        unnest(generate_series(DATE '2019-10-01', DATE '2021-09-30', INTERVAL 1 DAY))::DATE AS transaction_date
    FROM complete_accounts GROUP BY account_id
)
SELECT account_id, transaction_date AS day, stated - coalesce(sum(net) OVER (
    PARTITION BY account_id ORDER BY transaction_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), 0) AS balance
FROM calendar
LEFT JOIN (SELECT account_id, transaction_date, sum(deposit - withdrawal) AS net FROM postings GROUP BY ALL)
    USING (account_id, transaction_date)
