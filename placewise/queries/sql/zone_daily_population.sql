WITH days AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM sent_messages
), evenings AS (
    SELECT user_id, date, last(zone_id ORDER BY message_no) AS zone_id FROM sent_messages GROUP BY user_id, date
), presence AS (
    SELECT d.date, e.zone_id, lag(e.zone_id) OVER (PARTITION BY d.user_id ORDER BY d.date) AS yesterday
    FROM (SELECT * FROM days JOIN (SELECT DISTINCT user_id FROM evenings) ON true) d
    ASOF JOIN evenings e ON d.user_id = e.user_id AND d.date >= e.date
)
SELECT p.date, c.id AS zone_id, count(*) FILTER (p.zone_id = c.id) AS population,
       count(*) FILTER (p.zone_id = c.id AND p.yesterday IS DISTINCT FROM c.id) AS arrivals,
       count(*) FILTER (p.zone_id <> c.id AND p.yesterday = c.id) AS departures
FROM presence p
JOIN city_dimension c ON true
GROUP BY p.date, c.id
