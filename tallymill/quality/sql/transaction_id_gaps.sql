SELECT serial + 1 AS gap_start, next - 1 AS gap_end, next - serial - 1 AS missing_count
FROM (
    SELECT transaction_id::BIGINT AS serial, lead(serial) OVER (ORDER BY serial) AS next
    FROM bank_transactions
    WHERE regexp_full_match(transaction_id, '[0-9]{1,18}')
)
WHERE next > serial + 1
