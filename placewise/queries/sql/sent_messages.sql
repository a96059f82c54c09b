SELECT * FROM message_versions WHERE NOT is_after AND user_id IS NOT NULL
