WITH active AS (
    SELECT DISTINCT zone_id, user_id, date FROM geo_events WHERE user_id IS NOT NULL
), grid AS (
    SELECT * FROM (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM active)
    JOIN (SELECT DISTINCT zone_id FROM active) ON true
)
SELECT g.date, g.zone_id, count(DISTINCT user_id) FILTER (a.date = g.date) AS users_1d,
       count(DISTINCT user_id) FILTER (a.date > g.date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       users_1d / nullif(users_28d, 0) AS stickiness
FROM grid g
LEFT JOIN active a ON a.zone_id = g.zone_id AND a.date BETWEEN g.date - 27 AND g.date
GROUP BY g.date, g.zone_id
