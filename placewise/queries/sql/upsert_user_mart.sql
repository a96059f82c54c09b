SELECT a.* EXCLUDE (is_after),
       CASE WHEN b.act_city IS NULL THEN 'inserted'
            WHEN row(a.act_city, a.act_timezone, a.home_city, a.travel_array, a.local_time)
                 IS NOT DISTINCT FROM row(b.act_city, b.act_timezone, b.home_city, b.travel_array, b.local_time)
            THEN 'unchanged' ELSE 'updated' END AS change
FROM user_mart_versions a
LEFT JOIN user_mart b ON a.user_id IS NOT DISTINCT FROM b.user_id
WHERE a.is_after
