SELECT user_id, list_sort(list_distinct(list(channel_id))) AS channels,
       CAST(count(DISTINCT channel_id) AS INTEGER) AS channel_count
FROM log_rows
WHERE event_type = 'subscription' AND user_id IS NOT NULL
GROUP BY user_id
