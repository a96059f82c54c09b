SELECT * EXCLUDE (is_after) FROM stay_versions WHERE NOT is_after AND user_id IS NOT NULL
