SELECT user_id, trip_id, city, trip_start, trip_end, msg_count FROM user_stays
