SELECT account_type, classification, year_month, count(*) AS transaction_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(deposit)::DECIMAL(28, 2) AS total_deposit, sum(withdrawal)::DECIMAL(28, 2) AS total_withdrawal
FROM merged
GROUP BY CUBE (account_type, classification, year_month)
HAVING count(*) > 0
