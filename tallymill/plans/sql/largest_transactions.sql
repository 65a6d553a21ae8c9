SELECT *
FROM classified
QUALIFY row_number() OVER (
    PARTITION BY classification
    ORDER BY amount DESC, transaction_id, customer_id, account_id, transaction_date, transaction_type, account_type,
        balance, customer_name, join_date
) = 1
