SELECT grain, period, zone_id, reactions FROM period_versions WHERE NOT is_after AND reactions > 0
