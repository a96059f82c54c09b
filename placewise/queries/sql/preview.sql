SELECT * FROM user_mart ORDER BY user_id NULLS FIRST LIMIT 20
