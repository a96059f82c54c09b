SELECT *, home_by_busiest_stay = home_by_longest_stay AND home_by_longest_stay = home_by_busiest_city AS rules_agree
FROM (
    SELECT user_id, last(city ORDER BY trip_id) FILTER (is_long) AS long_stay_city,
           coalesce(long_stay_city, last(city ORDER BY msg_count, trip_id)) AS home_by_busiest_stay,
           coalesce(long_stay_city, last(city ORDER BY trip_duration_days, trip_id)) AS home_by_longest_stay,
           coalesce(long_stay_city, last(city ORDER BY city_messages, trip_id)) AS home_by_busiest_city
    FROM (SELECT *, sum(msg_count) OVER (PARTITION BY user_id, city) AS city_messages FROM user_stays)
    GROUP BY user_id
)
