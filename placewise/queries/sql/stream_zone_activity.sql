SELECT date_trunc('hour', event_datetime) AS hour_start, zone_id, count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions, count(*) FILTER (event_type = 'subscription') AS subscriptions,
       count(DISTINCT user_id) FILTER (event_type = 'message') AS senders
FROM zoned_rows
WHERE load_date IS NULL AND event_datetime IS NOT NULL
GROUP BY hour_start, zone_id
