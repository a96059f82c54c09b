SELECT user_id, local_time FROM user_mart WHERE user_id IS NOT NULL
