SELECT fields[1] AS customer_id, fields[2] AS customer_name, date_value AS join_date
FROM csv_fields
WHERE table_name = 'customers'
