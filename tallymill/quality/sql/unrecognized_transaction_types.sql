SELECT year_month, transaction_type, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    CASE lower(trim(transaction_type, ' ')) WHEN 'deposit' THEN 'deposit' WHEN 'withdrawal' THEN 'withdrawal' END
        AS trimmed_match
FROM merged
WHERE lower(transaction_type) NOT IN ('deposit', 'withdrawal')
GROUP BY year_month, transaction_type
