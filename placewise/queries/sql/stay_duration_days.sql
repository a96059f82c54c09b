SELECT user_id, trip_id, trip_start, trip_end, trip_duration_days FROM user_stays
