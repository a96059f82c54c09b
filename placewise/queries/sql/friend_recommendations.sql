SELECT * EXCLUDE (right_zone_id) FROM friend_recommendations_cross_zone WHERE zone_id = right_zone_id
