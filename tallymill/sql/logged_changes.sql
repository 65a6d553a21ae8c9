SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at) FROM account_changes
