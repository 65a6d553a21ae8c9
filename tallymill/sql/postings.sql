SELECT *,
    CASE WHEN lower(transaction_type) = 'deposit' THEN amount ELSE 0 END AS deposit,
    CASE WHEN lower(transaction_type) = 'withdrawal' THEN amount ELSE 0 END AS withdrawal
FROM complete_transactions
