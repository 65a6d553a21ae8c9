WITH states AS (
    SELECT account_id, account_type, balance, change_kind = 'close' AS closed, changed_at, change_id FROM logged_changes
    UNION ALL SELECT account_id, account_type, balance, false, NULL, NULL FROM bank_accounts
), at_month_end AS (
    SELECT *
    FROM (SELECT DISTINCT strftime(changed_at, '%Y-%m') AS year_month FROM logged_changes)
    JOIN states ON coalesce(strftime(changed_at, '%Y-%m'), '') <= year_month
    WHERE account_id IS NOT NULL AND (closed OR (account_type IS NOT NULL AND balance IS NOT NULL))
    QUALIFY row_number() OVER (
        PARTITION BY year_month, account_id
        ORDER BY changed_at DESC NULLS LAST, change_id DESC, balance DESC, account_type
    ) = 1
)
SELECT year_month, account_type, count(*) AS account_count, sum(balance)::DECIMAL(28, 2) AS total_balance
FROM at_month_end
WHERE NOT closed
GROUP BY ALL
