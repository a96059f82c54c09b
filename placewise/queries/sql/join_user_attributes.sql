SELECT user_id, act_city, act_timezone, local_time, home_city, channel_count
FROM user_mart
LEFT JOIN user_channel_sets USING (user_id)
WHERE user_id IS NOT NULL
