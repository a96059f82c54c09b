-- Nearby pairs without contact before October 2022, and whether they wrote to each other later.
WITH messages AS (
    SELECT * FROM ranked_copies WHERE load_date IS NULL AND date < DATE '2022-10-01'
    QUALIFY precedence = min(precedence) OVER (PARTITION BY message_id)
), channels AS (
    SELECT user_id, list_distinct(list(channel_id)) AS held
    FROM log_rows WHERE event_type = 'subscription' AND date < DATE '2022-10-01' GROUP BY user_id
), positions AS (
    SELECT * FROM messages LEFT JOIN channels USING (user_id) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_datetime DESC NULLS LAST, message_id DESC NULLS LAST) = 1
), contacts AS (
    SELECT user_left, user_right, min(date) AS met FROM direct_rows WHERE load_date IS NULL GROUP BY ALL
)
SELECT a.user_id AS user_left, b.user_id AS user_right, a.zone_id,
       coalesce(len(list_intersect(a.held, b.held)) > 0, false) AS recommended, c.met IS NOT NULL AS connected
FROM positions a
JOIN positions b ON a.zone_id = b.zone_id AND a.user_id < b.user_id
LEFT JOIN contacts c ON c.user_left = a.user_id AND c.user_right = b.user_id
WHERE haversine_km(a.lat, a.lon, b.lat, b.lon) <= 1 AND coalesce(c.met >= DATE '2022-10-01', true)
