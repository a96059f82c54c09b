SELECT zone_id, CAST(isodow(clock) AS INTEGER) AS weekday, CAST(hour(clock) AS INTEGER) AS local_hour,
       count(*) FILTER (event_type = 'message') AS messages, count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions, count(*) / min(zone_rows) AS share
FROM (
    SELECT *, timezone(coalesce(city_timezone, 'UTC'), timezone('UTC', event_datetime)) AS clock,
           count(*) OVER (PARTITION BY zone_id) AS zone_rows
    FROM geo_events WHERE event_datetime IS NOT NULL
)
GROUP BY zone_id, weekday, local_hour
