SELECT * REPLACE (transaction_date::TIMESTAMP AS transaction_date),
    strftime(transaction_date, '%Y-%m') AS year_month,
    weekofyear(transaction_date)::INT AS week_number,
    CASE WHEN amount > 1000 THEN 'high' WHEN amount >= 500 THEN 'medium' ELSE 'low' END AS classification
FROM bank_transactions
