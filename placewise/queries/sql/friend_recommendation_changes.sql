WITH earlier AS (
    SELECT * FROM pairs_by_delivery WHERE day = DATE '-infinity'
), later AS (
    SELECT * FROM pairs_by_delivery WHERE day = (SELECT coalesce(max(load_date), DATE '-infinity') FROM event_deliveries)
)
SELECT user_left, user_right, 'withdrawn' AS change,
       CASE WHEN EXISTS (SELECT 1 FROM direct_rows d WHERE d.user_left = e.user_left AND d.user_right = e.user_right)
            THEN 'contact' ELSE 'location' END AS reason,
       e.zone_id
FROM earlier e LEFT JOIN later l USING (user_left, user_right)
WHERE e.is_recommended AND l.is_recommended IS NOT TRUE
UNION ALL
SELECT user_left, user_right, 'added', CASE WHEN e.zone_id IS NULL THEN 'location' ELSE 'channel' END, l.zone_id
FROM later l LEFT JOIN earlier e USING (user_left, user_right)
WHERE l.is_recommended AND e.is_recommended IS NOT TRUE
