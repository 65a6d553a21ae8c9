WITH owners AS (
    SELECT account_id, min(member) AS household_id
    FROM bank_accounts JOIN household_members USING (customer_id)
    GROUP BY account_id
)
SELECT household_id, strftime(transaction_date, '%Y-%m') AS year_month, count(DISTINCT account_id) AS active_accounts,
    count(*) AS transaction_count, sum(deposit)::DECIMAL(28, 2) AS total_deposit,
    sum(withdrawal)::DECIMAL(28, 2) AS total_withdrawal
FROM postings JOIN owners USING (account_id)
GROUP BY ALL
