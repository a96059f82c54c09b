SELECT * EXCLUDE (is_long) FROM user_stays WHERE is_long
