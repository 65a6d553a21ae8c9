SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'unknown') AS year_month,
    CASE
        WHEN transaction_id IS NULL OR account_id IS NULL OR transaction_date IS NULL OR amount IS NULL
            OR transaction_type IS NULL THEN 'incomplete_transaction'
        WHEN account_id IN (SELECT account_id FROM holders) THEN 'kept'
        WHEN account_id IN (SELECT account_id FROM complete_accounts JOIN bank_customers USING (customer_id))
            THEN 'incomplete_customer'
        WHEN account_id IN (SELECT account_id FROM complete_accounts) THEN 'unknown_customer'
        WHEN account_id IN (SELECT account_id FROM bank_accounts) THEN 'incomplete_account'
        ELSE 'unknown_account'
    END AS outcome,
    count(*) AS row_count,
    sum(coalesce(amount, 0))::DECIMAL(28, 2) AS total_amount
FROM bank_transactions
GROUP BY 1, 2
