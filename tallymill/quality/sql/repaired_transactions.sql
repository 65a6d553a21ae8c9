WITH known AS (
    SELECT account_id FROM bank_accounts WHERE account_id IS NOT NULL
), plain AS (
    SELECT *, lower(trim(account_id, ' ')) AS plain_id, lower(trim(transaction_type, ' ')) AS plain_type
    FROM bank_transactions
), mended AS (
    SELECT *,
        CASE WHEN account_id NOT IN (FROM known) AND plain_id IN (FROM known) THEN plain_id END AS mended_id,
        -- DuckDB counts edits in bytes, so every other character is replaced by one of a single byte.
        regexp_replace(plain_type, '[^a-z]', '?', 'g') AS letters,
        CASE
            WHEN lower(transaction_type) IN ('deposit', 'withdrawal') THEN NULL
            WHEN levenshtein(letters, 'deposit') <= 1 THEN 'deposit'
            WHEN levenshtein(letters, 'withdrawal') <= 1 THEN 'withdrawal'
        END AS mended_type
    FROM plain
)
SELECT transaction_id, coalesce(mended_id, account_id) AS account_id, transaction_date, amount,
    coalesce(mended_type, transaction_type) AS transaction_type,
    concat_ws(',', if(mended_id IS NULL, NULL, 'account_id'), if(mended_type IS NULL, NULL, 'transaction_type'))
        AS repaired_columns
FROM mended
