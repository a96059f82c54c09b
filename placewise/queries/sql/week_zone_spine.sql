SELECT week, zone_id, week_message, week_reaction, week_subscription, week_user, month FROM zone_mart
