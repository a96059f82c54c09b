-- The nearby pairs worked out anew after each delivery. The log alone stands under the day -infinity.
WITH days AS (
    SELECT DISTINCT load_date AS day FROM event_deliveries UNION ALL SELECT DATE '-infinity'
), messages AS (
    SELECT * FROM ranked_copies JOIN days ON load_date IS NULL OR load_date <= day
    QUALIFY precedence = min(precedence) OVER (PARTITION BY day, message_id)
), positions AS (
    SELECT * FROM messages WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, user_id ORDER BY event_datetime DESC NULLS LAST, message_id DESC NULLS LAST
    ) = 1
), channels AS (
    SELECT day, user_id, list_distinct(list(channel_id)) AS held
    FROM all_rows JOIN days ON load_date IS NULL OR load_date <= day
    WHERE event_type = 'subscription'
    GROUP BY day, user_id
), pairs AS (
    SELECT a.day, a.user_id AS user_left, b.user_id AS user_right, a.zone_id
    FROM positions a JOIN positions b ON a.day = b.day AND a.zone_id = b.zone_id AND a.user_id < b.user_id
    WHERE haversine_km(a.lat, a.lon, b.lat, b.lon) <= 1
), contacts AS (
    SELECT user_left, user_right, min(coalesce(load_date, DATE '-infinity')) AS met FROM direct_rows GROUP BY ALL
)
SELECT p.*, coalesce(len(list_intersect(a.held, b.held)) > 0, false) AND coalesce(c.met > p.day, true) AS is_recommended
FROM pairs p
LEFT JOIN channels a ON a.day = p.day AND a.user_id = p.user_left
LEFT JOIN channels b ON b.day = p.day AND b.user_id = p.user_right
LEFT JOIN contacts c ON c.user_left = p.user_left AND c.user_right = p.user_right
