SELECT is_after, user_id, trip_id, city, first(previous_city ORDER BY message_no) AS previous_city,
       min(date) AS trip_start, max(date) AS trip_end, count(*) AS msg_count,
       CAST(max(date) - min(date) AS INTEGER) AS trip_duration_days, max(date) - min(date) > 27 AS is_long
FROM message_versions
GROUP BY is_after, user_id, trip_id, city
