SELECT *, 'kept' AS row_state FROM bank_transactions ANTI JOIN latest_messages USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM latest_messages SEMI JOIN bank_transactions USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM latest_messages ANTI JOIN bank_transactions USING (transaction_id)
