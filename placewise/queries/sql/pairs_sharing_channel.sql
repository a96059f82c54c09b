SELECT user_left, user_right, zone_id, shared_channels FROM close_pairs WHERE zone_id = right_zone_id AND shared_channels > 0
