SELECT *, NULL::TIMESTAMP AS received_at FROM bank_transactions
UNION ALL
SELECT transaction_id, account_id, transaction_date, amount, transaction_type, make_timestamp(epoch_us(received_at))
FROM transaction_feed
