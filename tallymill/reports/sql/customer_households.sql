SELECT household_members.customer_id, min(member) AS household_id, count(DISTINCT member) AS member_count,
    count(DISTINCT account_id) AS account_count
FROM household_members LEFT JOIN bank_accounts ON bank_accounts.customer_id = member
GROUP BY household_members.customer_id
