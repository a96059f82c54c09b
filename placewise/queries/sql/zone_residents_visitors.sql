WITH visits AS (
    SELECT strftime(date, '%Y-%m') AS month, zone_id, user_id, home_city, city = home_city AS is_resident
    FROM sent_messages JOIN resolve_home_city USING (user_id)
), origins AS (
    SELECT month, zone_id, home_city AS top_origin
    FROM visits WHERE NOT is_resident
    GROUP BY month, zone_id, home_city
    QUALIFY row_number() OVER (PARTITION BY month, zone_id ORDER BY count(DISTINCT user_id) DESC, home_city) = 1
)
SELECT month, zone_id, count(DISTINCT user_id) FILTER (is_resident) AS residents,
       count(DISTINCT user_id) FILTER (NOT is_resident) AS visitors, count(*) FILTER (is_resident) AS resident_messages,
       count(*) FILTER (NOT is_resident) AS visitor_messages, top_origin
FROM visits
LEFT JOIN origins USING (month, zone_id)
GROUP BY month, zone_id, top_origin
