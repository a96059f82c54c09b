SELECT user_left, user_right, zone_id, distance_km FROM close_pairs WHERE zone_id = right_zone_id AND NOT in_contact
