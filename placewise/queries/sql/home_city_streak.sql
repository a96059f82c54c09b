WITH days AS (
    SELECT user_id, date, min(city) AS city FROM sent_messages GROUP BY user_id, date HAVING count(DISTINCT city) = 1
), streaks AS (
    SELECT user_id, city AS home_city, min(date) AS streak_start, max(date) AS streak_end,
           CAST(count(*) AS INTEGER) AS streak_days
    FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id, city ORDER BY date) AS INTEGER) AS anchor FROM days)
    GROUP BY user_id, city, anchor
    HAVING count(*) >= 27
)
SELECT *
FROM (SELECT DISTINCT user_id FROM sent_messages)
LEFT JOIN streaks USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY streak_end DESC) = 1
