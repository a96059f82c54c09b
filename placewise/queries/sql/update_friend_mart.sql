SELECT p.user_left, p.user_right, TIMESTAMP '2023-01-06 02:00:00' AS processed_dttm, p.zone_id,
       timezone(coalesce(c.timezone, 'UTC'), TIMESTAMPTZ '2023-01-06 02:00:00+00') AS local_time,
       CASE WHEN s.zone_id IS NULL THEN 'inserted' WHEN s.zone_id <> p.zone_id THEN 'updated' ELSE 'unchanged' END AS change
FROM pairs_by_delivery p
JOIN city_dimension c ON c.id = p.zone_id
LEFT JOIN friend_recommendations s ON s.user_left = p.user_left AND s.user_right = p.user_right
WHERE p.is_recommended AND p.day = (SELECT coalesce(max(load_date), DATE '-infinity') FROM event_deliveries)
