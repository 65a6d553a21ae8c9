WITH last_changes AS (
    SELECT * FROM logged_changes WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM bank_accounts ANTI JOIN last_changes USING (account_id)
UNION ALL
SELECT c.account_id, if(a.account_id IS NULL, c.customer_id, a.customer_id), c.account_type, c.balance, change_id
FROM last_changes c LEFT JOIN bank_accounts a ON a.account_id = c.account_id
WHERE change_kind <> 'close'
