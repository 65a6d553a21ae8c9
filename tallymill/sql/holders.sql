SELECT * FROM complete_accounts JOIN complete_customers USING (customer_id)
