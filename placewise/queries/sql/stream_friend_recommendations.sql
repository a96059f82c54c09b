SELECT user_left, user_right, min(day) AS load_date, arg_min(zone_id, day) AS zone_id
FROM pairs_by_delivery
WHERE is_recommended
GROUP BY user_left, user_right
HAVING min(day) > DATE '-infinity'
