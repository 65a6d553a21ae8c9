SELECT transaction_id,
    CASE WHEN count(e.amount) = 0 THEN 'only_feed' WHEN count(f.amount) = 0 THEN 'only_export' ELSE 'differs' END
        AS problem,
    max(f.amount) AS feed_amount, max(e.amount) AS export_amount
FROM latest_messages f
FULL JOIN (SELECT * FROM exported_transactions WHERE COLUMNS(*) IS NOT NULL) e USING (transaction_id)
GROUP BY 1
HAVING bool_or(
    f.account_id = e.account_id AND f.transaction_date = e.transaction_date AND f.amount = e.amount
    AND lower(f.transaction_type) = lower(e.transaction_type)
) IS NOT TRUE
