SELECT month, zone_id, week, month_message, month_reaction, month_subscription, month_user FROM zone_mart
