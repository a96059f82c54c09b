WITH grid AS (
    SELECT zone_id, unnest([250, 500, 1000]) AS radius_m, count(*) AS users FROM last_location GROUP BY zone_id
), pairs AS (
    SELECT *, shared_channels > 0 AND NOT in_contact AS passes FROM close_pairs WHERE zone_id = right_zone_id
)
SELECT g.zone_id, g.radius_m, g.users, count(user_left) AS nearby, count(*) FILTER (shared_channels > 0) AS sharing,
       count(*) FILTER (passes) AS recommended,
       coalesce(len(list_distinct(flatten(list([user_left, user_right]) FILTER (passes)))), 0) AS users_served
FROM grid g
LEFT JOIN pairs p ON p.zone_id = g.zone_id AND p.distance_km <= g.radius_m / 1000
GROUP BY g.zone_id, g.radius_m, g.users
