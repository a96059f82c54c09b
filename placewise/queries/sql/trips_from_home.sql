SELECT j.* EXCLUDE (last_trip_id), back.trip_start AS return_date, j.first_trip_id > 0 AS left_from_home
FROM (
    SELECT user_id, min(trip_id) AS first_trip_id, home_city, min(trip_start) AS start_date, max(trip_end) AS end_date,
           list(city ORDER BY trip_id) AS stops, CAST(sum(msg_count) AS BIGINT) AS msg_count, max(trip_id) AS last_trip_id
    FROM (
        SELECT *, trip_id - row_number() OVER (PARTITION BY user_id ORDER BY trip_id) AS island
        FROM user_stays JOIN resolve_home_city USING (user_id)
        WHERE city <> home_city
    )
    GROUP BY user_id, home_city, island
) j
LEFT JOIN user_stays back ON back.user_id = j.user_id AND back.trip_id = j.last_trip_id + 1
