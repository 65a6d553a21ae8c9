SELECT delivery_id, change_id, account_id, transaction_id, amount, customer_id, account_type
FROM complete_messages JOIN (SELECT * FROM logged_changes WHERE COLUMNS(*) IS NOT NULL) USING (account_id)
WHERE change_kind = 'open'
    AND received_at BETWEEN changed_at - INTERVAL 168 HOURS AND changed_at + INTERVAL 168 HOURS
