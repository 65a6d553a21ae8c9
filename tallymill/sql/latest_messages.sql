SELECT transaction_id, account_id, transaction_date, amount, transaction_type
FROM complete_messages
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC) = 1
