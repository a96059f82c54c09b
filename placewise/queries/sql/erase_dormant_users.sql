WITH owned AS (
    SELECT *, coalesce(CAST(event.message_from AS VARCHAR), event.reaction_from, event."user") AS owner
    FROM social_events
), judged AS (
    SELECT *, owner IS NOT NULL AND DATE '2022-12-29' - max(date) OVER (PARTITION BY owner) > 180 AS is_erased
    FROM owned
), remaining_layer AS (
    SELECT date
    FROM judged j JOIN city_ranks c ON j.lat = c.lat AND j.lon = c.lon AND c.nearness = 1
    WHERE NOT is_erased AND event_type IN ('message', 'reaction', 'subscription')
    QUALIFY event_type <> 'message'
         OR row_number() OVER (PARTITION BY event_type, event.message_id ORDER BY distance_km, zone_id, date) = 1
)
SELECT date, count(*) FILTER (is_erased) AS erased_rows, count(*) FILTER (NOT is_erased) AS kept_rows,
       count(DISTINCT owner) FILTER (is_erased) AS erased_users, coalesce(any_value(stored), 0) AS layer_rows
FROM judged LEFT JOIN (SELECT date, count(*) AS stored FROM remaining_layer GROUP BY date) USING (date)
GROUP BY date
