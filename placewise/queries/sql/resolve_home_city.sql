SELECT user_id, home_city FROM user_mart WHERE user_id IS NOT NULL
