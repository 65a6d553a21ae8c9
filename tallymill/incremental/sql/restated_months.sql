WITH reported AS (
    SELECT account_id, year_month, sum(deposit) AS deposit, sum(withdrawal) AS withdrawal FROM merged GROUP BY ALL
), differences AS (
    SELECT year_month, coalesce(total_deposit, 0) - coalesce(deposit, 0) AS more_in,
        coalesce(total_withdrawal, 0) - coalesce(withdrawal, 0) AS more_out
    FROM reported FULL JOIN updated_totals USING (account_id, year_month)
)
SELECT year_month, count(*) AS account_count, sum(more_in)::DECIMAL(28, 2) AS deposit_change,
    sum(more_out)::DECIMAL(28, 2) AS withdrawal_change
FROM differences
WHERE year_month <= '2021-09' AND (more_in <> 0 OR more_out <> 0)
GROUP BY year_month
