SELECT grain, period, zone_id, subscriptions FROM period_versions WHERE NOT is_after AND subscriptions > 0
