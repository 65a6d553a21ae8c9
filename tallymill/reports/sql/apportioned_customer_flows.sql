WITH flows AS (
    SELECT account_id, (sum(deposit) * 100)::HUGEINT AS cents_in, (sum(withdrawal) * 100)::HUGEINT AS cents_out
    FROM postings GROUP BY account_id
), shares AS (
    SELECT *, count(*) OVER account AS n, customer_id = min(customer_id) OVER account AS is_first
    FROM (SELECT DISTINCT account_id, customer_id FROM holders) JOIN flows USING (account_id)
    WINDOW account AS (PARTITION BY account_id)
)
SELECT customer_id, count(*) AS active_accounts, count(*) FILTER (n > 1) AS shared_accounts,
    (sum(cents_in // n + if(is_first, cents_in % n, 0))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS total_deposit,
    (sum(cents_out // n + if(is_first, cents_out % n, 0))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS total_withdrawal
FROM shares
GROUP BY customer_id
