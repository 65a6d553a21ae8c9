SELECT problem, key_value, count(*) AS row_count
FROM (
    SELECT 'unknown_account' AS problem, account_id AS key_value
    FROM bank_transactions ANTI JOIN bank_accounts USING (account_id)
    UNION ALL
    SELECT 'unused_account', account_id FROM bank_accounts ANTI JOIN bank_transactions USING (account_id)
    UNION ALL
    SELECT 'unknown_customer', customer_id FROM bank_accounts ANTI JOIN bank_customers USING (customer_id)
    UNION ALL
    SELECT 'customer_without_account', customer_id FROM bank_customers ANTI JOIN bank_accounts USING (customer_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL
