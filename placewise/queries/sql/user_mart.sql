SELECT * EXCLUDE (is_after) FROM user_mart_versions WHERE NOT is_after
