WITH stored AS (
    SELECT account_id, list_sort(list(DISTINCT a)) AS versions, max(balance) AS balance
    FROM bank_accounts a GROUP BY account_id
), exported AS (
    SELECT account_id, list_sort(list(DISTINCT a)) AS versions, max(balance) AS balance
    FROM exported_accounts a GROUP BY account_id
)
SELECT account_id,
    CASE WHEN s.versions IS NULL THEN 'added' WHEN e.versions IS NULL THEN 'removed' ELSE 'changed' END AS difference,
    coalesce(len(s.versions), 0) AS old_rows, coalesce(len(e.versions), 0) AS new_rows,
    s.balance AS old_balance, e.balance AS new_balance
FROM stored s FULL JOIN exported e USING (account_id)
WHERE account_id IS NOT NULL AND s.versions IS DISTINCT FROM e.versions
