SELECT classification,
    row_number() OVER (PARTITION BY classification ORDER BY amount DESC, transaction_id, account_id, customer_id)
        AS amount_rank,
    transaction_id, account_id, customer_id, amount
FROM merged
