WITH sightings AS (
    SELECT e.user_id, e.lat, e.lon, timezone(e.city_timezone, timezone('UTC', e.event_datetime)) AS clock
    FROM geo_events e JOIN user_mart m ON m.user_id = e.user_id AND m.home_city = e.city
    WHERE abs(e.lat) <= 90 AND abs(e.lon) <= 180 AND e.event_datetime IS NOT NULL AND e.city_timezone IS NOT NULL
), cells AS (
    SELECT user_id, isodow(clock) <= 5 AND hour(clock) >= 9 AND hour(clock) < 17 AS at_work,
           CAST(floor(lat * 64) AS BIGINT) AS cell_lat, CAST(floor(lon * 64) AS BIGINT) AS cell_lon,
           count(DISTINCT CAST(clock AS DATE)) AS days, avg(lat) AS mean_lat, avg(lon) AS mean_lon
    FROM sightings
    GROUP BY ALL
), spots AS (
    SELECT * FROM cells QUALIFY row_number() OVER (PARTITION BY user_id, at_work ORDER BY days DESC, cell_lat, cell_lon) = 1
)
SELECT user_id, h.mean_lat AS home_lat, h.mean_lon AS home_lon, coalesce(h.days, 0) AS home_days,
       w.mean_lat AS work_lat, w.mean_lon AS work_lon, coalesce(w.days, 0) AS work_days,
       CAST(round(1000 * haversine_km(h.mean_lat, h.mean_lon, w.mean_lat, w.mean_lon)) AS BIGINT) AS commute_m
FROM (SELECT * FROM spots WHERE NOT at_work) h
FULL JOIN (SELECT * FROM spots WHERE at_work) w USING (user_id)
