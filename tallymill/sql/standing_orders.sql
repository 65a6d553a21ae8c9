WITH dates AS (
    SELECT DISTINCT account_id, lower(transaction_type) AS transaction_type, amount, transaction_date,
        day(transaction_date) AS due_day
    FROM postings WHERE deposit > 0 OR withdrawal > 0
), starts AS (
    SELECT *, CASE WHEN date_diff('month', lag(transaction_date) OVER series, transaction_date) IS DISTINCT FROM 1
        THEN transaction_date END AS run_start
    FROM dates
    WINDOW series AS (PARTITION BY account_id, transaction_type, amount, due_day ORDER BY transaction_date)
), runs AS (
    SELECT *, max(run_start) OVER series AS first_date
    FROM starts
    WINDOW series AS (PARTITION BY account_id, transaction_type, amount, due_day ORDER BY transaction_date)
)
SELECT account_id, transaction_type, amount, first_date, max(transaction_date) AS last_date,
    count(*)::INT AS month_count
FROM runs
GROUP BY ALL
HAVING count(*) >= 3
