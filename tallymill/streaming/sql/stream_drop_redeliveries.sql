SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM complete_messages
