SELECT received_at::DATE AS received_date, classification, amount, delivery_id, transaction_id, account_id, customer_id
FROM merged_messages
QUALIFY row_number() OVER (
    PARTITION BY received_date, classification ORDER BY amount DESC, delivery_id, customer_id
) = 1
