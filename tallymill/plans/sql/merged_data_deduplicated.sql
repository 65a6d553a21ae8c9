SELECT * EXCLUDE (classification)
FROM classified
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date DESC, customer_id, account_id, amount, transaction_type, account_type, balance,
        customer_name, join_date
) = 1
