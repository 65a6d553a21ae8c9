SELECT DISTINCT account_id, transaction_date, count(*) OVER recent AS count_30d,
    (sum(deposit) OVER recent)::DECIMAL(28, 2) AS deposit_30d,
    (sum(withdrawal) OVER recent)::DECIMAL(28, 2) AS withdrawal_30d, max(amount) OVER recent AS max_amount_30d
FROM postings
WINDOW recent AS (PARTITION BY account_id ORDER BY transaction_date RANGE INTERVAL 29 DAYS PRECEDING)
