SELECT date, rule, count(*) AS bad_rows, day_rows
FROM (
    SELECT date, day_rows, unnest(CASE WHEN NOT is_known THEN ['unknown_type'] ELSE [
               CASE WHEN user_id IS NULL THEN 'no_user' END,
               CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_location'
                    WHEN NOT is_located OR (lat = 0 AND lon = 0) OR abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_location' END,
               CASE WHEN event_datetime IS NULL THEN 'bad_time'
                    WHEN CAST(event_datetime AS DATE) <> date THEN 'other_day' END,
               CASE WHEN event_type = 'message' AND message_id IS NULL THEN 'no_message_id'
                    WHEN event_type = 'message' AND copies > 1 THEN 'repeated_message_id' END,
               CASE WHEN event_type = 'subscription' AND channel_id IS NULL THEN 'no_channel' END
           ] END) AS rule
    FROM (
        SELECT *, count(*) OVER (PARTITION BY date) AS day_rows, count(*) OVER (PARTITION BY event_type, message_id) AS copies
        FROM log_rows
    )
)
WHERE rule IS NOT NULL
GROUP BY date, rule, day_rows
