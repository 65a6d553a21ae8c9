WITH holdings AS (
    SELECT *
    FROM (SELECT customer_id, account_id FROM bank_accounts UNION SELECT customer_id, account_id FROM account_changes)
    WHERE customer_id IS NOT NULL AND account_id IS NOT NULL
), closed AS (
    SELECT account_id FROM account_changes WHERE account_id IS NOT NULL
    GROUP BY account_id HAVING last(change_kind ORDER BY changed_at, change_id) = 'close'
), gone_customers AS (
    SELECT customer_id FROM holdings GROUP BY customer_id HAVING bool_and(account_id IN (FROM closed))
), gone_accounts AS (
    SELECT account_id FROM holdings GROUP BY account_id HAVING bool_and(customer_id IN (FROM gone_customers))
), stored(table_name, customer_id, account_id) AS (
    SELECT 'bank_accounts', customer_id, account_id FROM bank_accounts
    UNION ALL SELECT 'bank_transactions', NULL, account_id FROM bank_transactions
    UNION ALL SELECT 'bank_customers', customer_id, NULL FROM bank_customers
    UNION ALL SELECT 'transaction_feed', NULL, account_id FROM transaction_feed
    UNION ALL SELECT 'account_changes', customer_id, account_id FROM account_changes
    UNION ALL SELECT 'classified_data', customer_id, account_id FROM merged
)
SELECT *, count(*) AS deleted_rows
FROM stored
WHERE customer_id IN (FROM gone_customers) OR account_id IN (FROM gone_accounts)
GROUP BY ALL
