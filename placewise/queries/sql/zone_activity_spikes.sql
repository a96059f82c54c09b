WITH daily AS (
    SELECT date, zone_id, CAST(sum(n) AS BIGINT) AS events, count(user_id) AS users,
           coalesce(max(n) FILTER (user_id IS NOT NULL), 0) AS top_user_events
    FROM (SELECT date, zone_id, user_id, count(*) AS n FROM geo_events GROUP BY ALL)
    GROUP BY date, zone_id
)
SELECT d.date, d.zone_id, d.events, median(coalesce(earlier.events, 0)) AS baseline, d.users, d.top_user_events
FROM (SELECT *, CAST(unnest(generate_series(1, 28)) AS INTEGER) AS days_back FROM daily) d
LEFT JOIN daily earlier ON earlier.zone_id = d.zone_id AND earlier.date = d.date - d.days_back
WHERE d.date >= (SELECT min(date) + 28 FROM daily) AND d.events >= 10
GROUP BY d.date, d.zone_id, d.events, d.users, d.top_user_events
HAVING d.events > 3 * baseline
