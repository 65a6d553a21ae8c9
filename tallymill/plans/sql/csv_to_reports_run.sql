WITH facts AS (
    SELECT *
    FROM exported_transactions JOIN exported_accounts USING (account_id) JOIN exported_customers USING (customer_id)
    WHERE COLUMNS(*) IS NOT NULL
), means AS (
    SELECT sum(amount) * 100 AS cents, count(*) AS n FROM facts GROUP BY customer_id
), peaks AS (
    SELECT max(amount) AS amount FROM facts GROUP BY amount > 1000, amount >= 500
), totals AS (
    SELECT 'total_deposits_withdrawals' AS output_name,
        count(DISTINCT (account_id, last_day(transaction_date))) AS row_count,
        sum(if(lower(transaction_type) IN ('deposit', 'withdrawal'), amount, 0))::DECIMAL(38, 6) AS control_total
    FROM facts
    UNION ALL
    SELECT 'total_balance_by_account_type', count(DISTINCT (account_type, last_day(transaction_date))),
        sum(balance)::DECIMAL(38, 6)
    FROM facts
    UNION ALL
    SELECT 'avg_transaction_per_customer', count(*),
        sum(sign(cents) * ((abs(cents)::HUGEINT * 20000 + n) // (2 * n)))::DECIMAL(31, 0) * 0.000001
    FROM means
    UNION ALL
    SELECT 'classified_data', count(*), sum(amount)::DECIMAL(38, 6) FROM facts
    UNION ALL
    SELECT 'weekly_aggregates', count(DISTINCT (amount > 1000, amount >= 500, weekofyear(transaction_date))),
        count(*)::DECIMAL(38, 6)
    FROM facts
    UNION ALL
    SELECT 'largest_transactions', count(*), sum(amount)::DECIMAL(38, 6) FROM peaks
)
SELECT * FROM totals
