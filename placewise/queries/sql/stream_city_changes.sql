WITH days AS (
    SELECT DISTINCT load_date AS day FROM event_deliveries UNION ALL SELECT DATE '-infinity'
), positions AS (
    SELECT * FROM ranked_positions JOIN days ON load_date IS NULL OR load_date <= day
    QUALIFY newness = max(newness) OVER (PARTITION BY user_id, day)
)
SELECT user_id, day AS load_date, lag(city) OVER (PARTITION BY user_id ORDER BY day) AS from_city, city AS to_city,
       message_id, event_datetime
FROM positions
QUALIFY from_city <> to_city
