SELECT t.*, a.customer_id, account_type, balance, customer_name, join_date,
    CASE WHEN a.account_id IS NULL THEN 'no_account' WHEN c.customer_id IS NULL THEN 'no_customer' ELSE 'matched' END
        AS match_status
FROM complete_transactions t
LEFT JOIN complete_accounts a ON a.account_id = t.account_id
LEFT JOIN complete_customers c ON c.customer_id = a.customer_id
