SELECT grain, period, zone_id, senders FROM period_versions WHERE NOT is_after AND senders > 0
