SELECT fields[1] AS account_id, fields[2] AS customer_id, fields[3] AS account_type, money_value AS balance
FROM csv_fields
WHERE table_name = 'accounts'
