SELECT user_id, trip_start, trip_id, city FROM user_stays ORDER BY user_id, trip_start, trip_id
