WITH lines AS (
    SELECT 'transactions' AS table_name, * FROM transactions_csv
    UNION ALL SELECT 'accounts', * FROM accounts_csv
    UNION ALL SELECT 'customers', * FROM customers_csv
), split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM lines
    WHERE line_no <> 1 AND trim(line_text) <> ''
), picked AS (
    SELECT *,
        CASE WHEN table_name <> 'accounts' THEN fields[3] END AS date_text,
        CASE WHEN table_name <> 'customers' THEN replace(fields[4], ',', '') END AS money_text
    FROM split
)
SELECT *,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') THEN try_cast(date_text AS DATE) END AS date_value,
    CASE WHEN regexp_full_match(money_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(money_text AS DECIMAL(18, 2)) END AS money_value
FROM picked
