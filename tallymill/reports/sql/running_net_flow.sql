SELECT account_id, transaction_id, transaction_date, (deposit - withdrawal)::DECIMAL(18, 2) AS signed_amount,
    (sum(deposit - withdrawal) OVER (
        PARTITION BY account_id ORDER BY transaction_date, length(transaction_id), transaction_id
    ))::DECIMAL(28, 2) AS running_net
FROM postings
