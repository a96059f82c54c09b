SELECT user_id, events, list_transform(range(8), lambda part: len(list_filter(parts, lambda p: p = part)) / events) AS profile
FROM (
    SELECT user_id, count(*) AS events, list(hour(timezone(city_timezone, timezone('UTC', event_datetime))) // 3) AS parts
    FROM geo_events
    WHERE user_id IS NOT NULL AND event_datetime IS NOT NULL AND city_timezone IS NOT NULL
    GROUP BY user_id
)
WHERE events >= 10
