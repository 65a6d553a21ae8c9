WITH moments AS (
    SELECT *, CASE WHEN change_kind <> 'close' THEN [customer_id, account_type, balance::VARCHAR] END AS state
    FROM logged_changes WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
), turning_points AS (
    SELECT * FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY changed_at)
)
SELECT account_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to, customer_id, account_type, balance
FROM turning_points
QUALIFY state IS NOT NULL
