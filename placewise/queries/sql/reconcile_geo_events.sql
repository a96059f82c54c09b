SELECT date, event_type, raw_rows, unlocated_rows, raw_rows - unlocated_rows - coalesce(kept, 0) AS collapsed_rows,
       coalesce(kept, 0) AS stored_rows
FROM (
    SELECT date, event_type, count(*) AS raw_rows, count(*) FILTER (NOT is_located) AS unlocated_rows
    FROM log_rows WHERE is_known GROUP BY ALL
)
LEFT JOIN (SELECT date, event_type, count(*) AS kept FROM geo_events GROUP BY ALL) USING (date, event_type)
