SELECT user_id, message_id, event_datetime, lat, lon, zone_id, city
FROM ranked_positions
WHERE load_date IS NULL
QUALIFY newness = max(newness) OVER (PARTITION BY user_id)
