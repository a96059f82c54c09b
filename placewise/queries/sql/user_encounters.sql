SELECT user_left, user_right, count(*) AS encounters, count(DISTINCT CAST(met AS DATE)) AS encounter_days,
       min(met) AS first_met, max(met) AS last_met
FROM (
    SELECT a.user_id AS user_left, b.user_id AS user_right, least(a.event_datetime, b.event_datetime) AS met
    FROM (SELECT *, date_trunc('hour', event_datetime) + to_hours(unnest([-1, 0, 1])) AS near_hour FROM geocode_messages) a
    JOIN geocode_messages b ON date_trunc('hour', b.event_datetime) = a.near_hour AND a.user_id < b.user_id
    WHERE abs(epoch_us(a.event_datetime) - epoch_us(b.event_datetime)) <= 900e6
      AND haversine_km(a.lat, a.lon, b.lat, b.lon) <= 0.2
)
GROUP BY user_left, user_right
