-- Messages numbered in each user's order, with their stay.
SELECT *, CAST(sum(city_changed) OVER (PARTITION BY is_after, user_id ORDER BY message_no) AS BIGINT) AS trip_id
FROM (
    SELECT *, row_number() OVER history AS message_no, lag(city) OVER history AS previous_city,
           CASE WHEN city <> lag(city) OVER history THEN 1 ELSE 0 END AS city_changed
    FROM layer_versions
    WHERE event_type = 'message'
    WINDOW history AS (PARTITION BY is_after, user_id ORDER BY date, event_datetime NULLS FIRST, message_id NULLS FIRST)
)
