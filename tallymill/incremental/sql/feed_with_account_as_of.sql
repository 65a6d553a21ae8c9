SELECT delivery_id, received_at, f.account_id, amount, change_id, change_kind, account_type, balance
FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM transaction_feed) f
ASOF LEFT JOIN (
    SELECT * FROM logged_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
) c ON c.account_id = f.account_id AND received_at >= changed_at
