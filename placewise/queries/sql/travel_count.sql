SELECT user_id, travel_count FROM user_mart WHERE user_id IS NOT NULL
