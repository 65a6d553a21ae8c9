WITH paused AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY account_id ORDER BY received_at) + INTERVAL 30 MINUTES
        AS after_pause
    FROM complete_messages
), sessions AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY received_at) AS pauses FROM paused
)
SELECT account_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS message_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM sessions
GROUP BY account_id, pauses
HAVING count(*) >= 3
