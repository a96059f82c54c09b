SELECT m.is_after, m.user_id, m.city AS act_city, m.city_timezone AS act_timezone,
       s.home_city, s.travel_count, s.travel_array,
       CASE WHEN m.user_id IS NOT NULL THEN timezone(m.city_timezone, timezone('UTC', m.event_datetime)) END AS local_time
FROM (SELECT * FROM message_versions QUALIFY message_no = max(message_no) OVER (PARTITION BY is_after, user_id)) m
LEFT JOIN (
    SELECT is_after, user_id, count(*) AS travel_count, list(city ORDER BY trip_id) AS travel_array,
           coalesce(last(city ORDER BY trip_id) FILTER (is_long), last(city ORDER BY msg_count, trip_id)) AS home_city
    FROM stay_versions
    GROUP BY is_after, user_id
) s ON m.is_after = s.is_after AND m.user_id = s.user_id
