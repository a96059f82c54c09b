SELECT DISTINCT user_id, channel_id
FROM log_rows
WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel_id IS NOT NULL
