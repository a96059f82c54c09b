SELECT user_left, user_right, shared_channels > 0 AS share_channel FROM close_pairs WHERE zone_id = right_zone_id
