SELECT CASE WHEN km IS NULL THEN 'unknown' WHEN km <= 1 THEN '0-1' WHEN km <= 10 THEN '1-10' WHEN km <= 100 THEN '10-100'
            WHEN km <= 1000 THEN '100-1000' ELSE '1000+' END AS band,
       count(*) AS pairs, count(*) FILTER (two_way) AS two_way_pairs, count(*) FILTER (shared > 0) AS channel_pairs,
       CAST(sum(sent + received) AS BIGINT) AS messages
FROM (
    SELECT c.*, haversine_km(a.lat, a.lon, b.lat, b.lon) AS km, len(list_intersect(s.channels, t.channels)) AS shared
    FROM symmetric_contacts c
    LEFT JOIN last_location a ON a.user_id = c.user_id
    LEFT JOIN last_location b ON b.user_id = c.contact_id
    LEFT JOIN user_channel_sets s ON s.user_id = c.user_id
    LEFT JOIN user_channel_sets t ON t.user_id = c.contact_id
    WHERE c.user_id < c.contact_id
)
GROUP BY band
