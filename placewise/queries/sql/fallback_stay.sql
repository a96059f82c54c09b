SELECT user_id, last(city ORDER BY msg_count, trip_id) AS city FROM user_stays GROUP BY user_id
