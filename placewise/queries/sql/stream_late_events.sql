SELECT date, zone_id, count(*) FILTER (load_date - date <= 3) AS on_time_events,
       count(*) FILTER (load_date - date > 3) AS late_events, CAST(max(load_date - date) AS INTEGER) AS max_delay_days
FROM stream_geo_events
GROUP BY date, zone_id
