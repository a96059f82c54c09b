SELECT 'geo_events' AS output_name, count(*) AS row_count, count(DISTINCT user_id) AS control_total FROM geo_events
UNION ALL
SELECT 'user_mart', count(*), CAST(coalesce(sum(travel_count), 0) AS BIGINT) FROM user_mart
UNION ALL
SELECT 'zone_mart', count(*), CAST(coalesce(sum(week_message), 0) AS BIGINT) FROM zone_mart
UNION ALL
SELECT 'friend_recommendations', count(*) // 2, count(DISTINCT user_id)
FROM (SELECT unnest([user_left, user_right]) AS user_id FROM friend_recommendations)
