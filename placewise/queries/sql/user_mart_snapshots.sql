WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS month_end
    FROM social_events
), stays_so_far AS (
    SELECT user_id, month_end, trip_id, city, count(*) AS msg_count, max(date) - min(date) > 27 AS is_long
    FROM sent_messages JOIN month_ends ON date <= month_end
    GROUP BY user_id, month_end, trip_id, city
)
SELECT user_id, strftime(month_end, '%Y-%m') AS month, last(city ORDER BY trip_id) AS act_city,
       coalesce(last(city ORDER BY trip_id) FILTER (is_long), last(city ORDER BY msg_count, trip_id)) AS home_city,
       count(*) AS travel_count
FROM stays_so_far
GROUP BY user_id, month_end
