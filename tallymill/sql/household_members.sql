WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM bank_accounts a JOIN bank_accounts b ON a.account_id = b.account_id AND a.customer_id <> b.customer_id
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS member
    FROM (SELECT customer_id FROM bank_accounts UNION ALL SELECT customer_id FROM bank_customers)
    WHERE customer_id IS NOT NULL
    UNION
    SELECT reached.customer_id, other FROM reached JOIN links ON links.customer_id = member
)
SELECT * FROM reached
