SELECT month, zone_id, * EXCLUDE (is_after, month, zone_id) FROM unfilled_zone_mart_versions WHERE NOT is_after
