SELECT user_id, CAST(row_number() OVER homes AS INTEGER) AS home_no, home_city, lag(home_city) OVER homes AS previous_home,
       valid_from, lead(valid_from) OVER homes AS valid_to, long_stays
FROM (
    SELECT user_id, city AS home_city, min(trip_start) AS valid_from, count(*) AS long_stays
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY trip_id)
                  - row_number() OVER (PARTITION BY user_id, city ORDER BY trip_id) AS island
        FROM user_stays WHERE is_long
    )
    GROUP BY user_id, city, island
)
WINDOW homes AS (PARTITION BY user_id ORDER BY valid_from)
