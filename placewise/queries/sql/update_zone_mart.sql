SELECT a.*, CASE WHEN b.week IS NULL THEN 'inserted' WHEN a = b THEN 'unchanged' ELSE 'updated' END AS change
FROM (SELECT * EXCLUDE (is_after) FROM zone_mart_versions WHERE is_after) a
LEFT JOIN zone_mart b ON a.week = b.week AND a.zone_id = b.zone_id
