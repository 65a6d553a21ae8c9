SELECT customer_id, account_id, transaction_id, transaction_date::TIMESTAMP AS transaction_date, amount,
    transaction_type, year_month, account_type, balance, customer_name, join_date::TIMESTAMP AS join_date,
    classification
FROM merged
