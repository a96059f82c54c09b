SELECT user_id, min(event_datetime) AS session_start, max(event_datetime) AS session_end,
       count(*) FILTER (event_type = 'message') AS messages, count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_datetime) AS session_no
    FROM (
        SELECT *, event_datetime - lag(event_datetime) OVER (PARTITION BY user_id ORDER BY event_datetime) AS gap
        FROM log_rows WHERE user_id IS NOT NULL AND event_datetime IS NOT NULL
    )
)
GROUP BY user_id, session_no
