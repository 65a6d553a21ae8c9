SELECT *,
    strftime(transaction_date, '%Y-%m') AS year_month,
    CASE WHEN amount > 1000 THEN 'high' WHEN amount >= 500 THEN 'medium' ELSE 'low' END AS classification
FROM postings JOIN holders USING (account_id)
