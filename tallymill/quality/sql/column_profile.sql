WITH cells AS (
    SELECT 'transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_transactions) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'accounts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_accounts) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), counted AS (
    SELECT *, CASE WHEN column_name IN ('amount', 'balance') THEN cell::DECIMAL(18, 2) END AS money, count(*) AS n
    FROM cells
    GROUP BY ALL
), declared AS (
    SELECT 'transactions' AS table_name, column_name FROM (DESCRIBE bank_transactions)
    UNION ALL SELECT 'accounts', column_name FROM (DESCRIBE bank_accounts)
    UNION ALL SELECT 'customers', column_name FROM (DESCRIBE bank_customers)
)
SELECT table_name, column_name,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    first(cell ORDER BY money, cell) FILTER (cell IS NOT NULL) AS min_value,
    last(cell ORDER BY money, cell) FILTER (cell IS NOT NULL) AS max_value,
    first(cell ORDER BY n DESC, money, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
