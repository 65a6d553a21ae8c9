WITH holdings AS (
    SELECT customer_id, account_id, max(balance) AS balance FROM complete_accounts GROUP BY ALL
), owned AS (
    SELECT customer_id, count(*) AS accounts, sum(balance) AS balance FROM holdings GROUP BY ALL
), activity AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (amount > 1000) AS high, sum(deposit) AS deposit,
        sum(withdrawal) AS withdrawal, max(transaction_date) AS last_date
    FROM holdings JOIN postings USING (account_id) GROUP BY ALL
)
SELECT customer_id, join_date, coalesce(accounts, 0) AS account_count,
    coalesce(balance, 0)::DECIMAL(28, 2) AS total_balance, coalesce(n, 0) AS transaction_count,
    coalesce(high, 0) AS high_count, coalesce(deposit, 0)::DECIMAL(28, 2) AS total_deposit,
    coalesce(withdrawal, 0)::DECIMAL(28, 2) AS total_withdrawal, last_date
FROM (SELECT customer_id, min(join_date) AS join_date FROM complete_customers GROUP BY ALL)
LEFT JOIN owned USING (customer_id)
LEFT JOIN activity USING (customer_id)
