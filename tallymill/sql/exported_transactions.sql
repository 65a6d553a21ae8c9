SELECT file_name, fields[1] AS transaction_id, fields[2] AS account_id, date_value AS transaction_date,
    money_value AS amount, fields[5] AS transaction_type
FROM csv_fields
WHERE table_name = 'transactions'
