WITH closes AS (
    SELECT DISTINCT strftime(instant, '%Y-%m') AS close_month, date_trunc('month', instant) + INTERVAL 1 MONTH AS ends
    FROM (
        SELECT make_timestamp(epoch_us(received_at)) AS instant FROM transaction_feed
        UNION ALL SELECT changed_at FROM logged_changes
    )
), messages AS (
    SELECT * EXCLUDE (ends, delivery_id, received_at) FROM closes JOIN complete_messages ON received_at < ends
    QUALIFY row_number() OVER (PARTITION BY close_month, transaction_id ORDER BY received_at DESC, delivery_id DESC) = 1
), changes AS (
    SELECT * FROM closes JOIN logged_changes ON changed_at < ends
    QUALIFY row_number() OVER (PARTITION BY close_month, account_id ORDER BY changed_at DESC, change_id DESC) = 1
), transactions AS (
    SELECT * FROM (SELECT close_month, t.* FROM closes, complete_transactions t)
    ANTI JOIN messages USING (close_month, transaction_id)
    UNION ALL BY NAME SELECT * FROM messages
), accounts AS (
    SELECT * FROM (SELECT close_month, a.* FROM closes, bank_accounts a)
    ANTI JOIN changes USING (close_month, account_id)
    UNION ALL
    SELECT close_month, c.account_id, if(a.account_id IS NULL, c.customer_id, a.customer_id), c.account_type, c.balance
    FROM changes c LEFT JOIN bank_accounts a ON a.account_id = c.account_id
    WHERE change_kind <> 'close'
), customers AS (
    SELECT close_month, customer_id FROM closes, complete_customers
    UNION ALL
    SELECT close_month, customer_id
    FROM closes JOIN exported_customers ON join_date < ends ANTI JOIN bank_customers USING (customer_id)
    WHERE customer_name IS NOT NULL
), facts AS (
    SELECT *
    FROM transactions JOIN accounts USING (close_month, account_id) JOIN customers USING (close_month, customer_id)
    WHERE account_type IS NOT NULL AND balance IS NOT NULL
), means AS (
    SELECT close_month, sum(amount) * 100 AS cents, count(*) AS n FROM facts GROUP BY close_month, customer_id
), peaks AS (
    SELECT close_month, max(amount) AS amount FROM facts GROUP BY close_month, amount > 1000, amount >= 500
)
SELECT close_month, 'total_deposits_withdrawals' AS output_name,
    count(DISTINCT (account_id, last_day(transaction_date))) AS row_count,
    sum(if(lower(transaction_type) IN ('deposit', 'withdrawal'), amount, 0))::DECIMAL(38, 6) AS control_total
FROM facts GROUP BY close_month
UNION ALL
SELECT close_month, 'total_balance_by_account_type', count(DISTINCT (account_type, last_day(transaction_date))),
    sum(balance)::DECIMAL(38, 6)
FROM facts GROUP BY close_month
UNION ALL
SELECT close_month, 'avg_transaction_per_customer', count(*),
    sum(sign(cents) * ((abs(cents)::HUGEINT * 20000 + n) // (2 * n)))::DECIMAL(31, 0) * 0.000001
FROM means GROUP BY close_month
UNION ALL
SELECT close_month, 'classified_data', count(*), sum(amount)::DECIMAL(38, 6) FROM facts GROUP BY close_month
UNION ALL
SELECT close_month, 'weekly_aggregates', count(DISTINCT (amount > 1000, amount >= 500, weekofyear(transaction_date))),
    count(*)::DECIMAL(38, 6)
FROM facts GROUP BY close_month
UNION ALL
SELECT close_month, 'largest_transactions', count(*), sum(amount)::DECIMAL(38, 6) FROM peaks GROUP BY close_month
