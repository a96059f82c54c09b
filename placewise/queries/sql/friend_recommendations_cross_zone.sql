SELECT user_left, user_right, TIMESTAMP '2022-12-29 02:00:00' AS processed_dttm, zone_id,
       timezone(coalesce(city_timezone, 'UTC'), timezone('UTC', processed_dttm)) AS local_time, right_zone_id
FROM close_pairs
WHERE shared_channels > 0 AND NOT in_contact
