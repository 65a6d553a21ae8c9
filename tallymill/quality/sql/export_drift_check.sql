WITH sides AS (
    SELECT true AS is_old, 'amount' AS money_name, amount AS money, 'transaction_type' AS text_name,
        transaction_type AS text
    FROM bank_transactions
    UNION ALL SELECT false, 'amount', amount, 'transaction_type', transaction_type FROM exported_transactions
    UNION ALL SELECT true, 'balance', balance, 'account_type', account_type FROM bank_accounts
    UNION ALL SELECT false, 'balance', balance, 'account_type', account_type FROM exported_accounts
), counts AS (
    SELECT column_name, money, text, money IS NULL AND text IS NULL AS is_null,
        count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
    FROM (
        SELECT is_old, money_name AS column_name, money FROM sides
        UNION ALL BY NAME SELECT is_old, text_name AS column_name, text FROM sides
    )
    GROUP BY ALL
), shares AS (
    SELECT *, if(is_null, NULL, old_rows / nullif(sum(old_rows) OVER alike, 0)
        - new_rows / nullif(sum(new_rows) OVER alike, 0)) AS gap
    FROM counts WINDOW alike AS (PARTITION BY column_name, is_null)
)
SELECT column_name,
    sum(if(is_null, 0, old_rows))::BIGINT AS old_count, sum(if(is_null, 0, new_rows))::BIGINT AS new_count,
    sum(if(is_null, old_rows, 0))::BIGINT AS old_nulls, sum(if(is_null, new_rows, 0))::BIGINT AS new_nulls,
    round(if(column_name IN ('amount', 'balance'), max(abs(running_gap)), sum(abs(gap)) / 2), 12) AS distance
FROM (SELECT *, sum(gap) OVER (PARTITION BY column_name ORDER BY money) AS running_gap FROM shares)
GROUP BY column_name
