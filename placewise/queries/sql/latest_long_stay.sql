SELECT user_id, last(city ORDER BY trip_id) FILTER (is_long) AS city FROM user_stays GROUP BY user_id
