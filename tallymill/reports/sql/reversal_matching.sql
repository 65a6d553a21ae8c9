SELECT r.transaction_id, r.account_id, r.transaction_date, r.amount,
    o.transaction_id AS original_id, o.transaction_date AS original_date
FROM (SELECT *, row_number() OVER () AS reversal FROM postings WHERE deposit < 0 OR withdrawal < 0) r
LEFT JOIN postings o ON o.account_id = r.account_id AND lower(o.transaction_type) = lower(r.transaction_type)
    AND o.amount = -r.amount AND r.transaction_date - o.transaction_date BETWEEN 0 AND 60
QUALIFY row_number() OVER (PARTITION BY reversal ORDER BY o.transaction_date DESC, o.transaction_id) = 1
