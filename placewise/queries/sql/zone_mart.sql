SELECT * EXCLUDE (is_after) FROM zone_mart_versions WHERE NOT is_after
