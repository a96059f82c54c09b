SELECT user_id, act_city, act_timezone FROM user_mart WHERE user_id IS NOT NULL
