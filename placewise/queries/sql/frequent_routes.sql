WITH routes AS (
    SELECT user_id, city AS city_1, lead(city, 1) OVER route AS city_2, lead(city, 2) OVER route AS city_3,
           lead(city, 3) OVER route AS city_4
    FROM user_stays
    WINDOW route AS (PARTITION BY user_id ORDER BY trip_id)
)
SELECT city_1, city_2, city_3, city_4, count(DISTINCT user_id) AS users, count(*) AS occurrences
FROM (
    SELECT * FROM routes WHERE city_4 IS NOT NULL
    UNION ALL
    SELECT * REPLACE (NULL AS city_4) FROM routes WHERE city_3 IS NOT NULL
)
GROUP BY ALL
HAVING users >= 2
