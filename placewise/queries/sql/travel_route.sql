SELECT user_id, travel_array FROM user_mart WHERE user_id IS NOT NULL
