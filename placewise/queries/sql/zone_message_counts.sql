SELECT grain, period, zone_id, messages FROM period_versions WHERE NOT is_after AND messages > 0
