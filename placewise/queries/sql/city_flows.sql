WITH flows AS (
    SELECT strftime(trip_start, '%Y-%m') AS month, previous_city AS from_city, city AS to_city, count(*) AS moves,
           count(DISTINCT user_id) AS travellers
    FROM user_stays WHERE previous_city IS NOT NULL GROUP BY ALL
)
SELECT f.*, f.moves / sum(f.moves) OVER (PARTITION BY f.month, f.from_city) AS share,
       f.moves - coalesce(back.moves, 0) AS net_moves
FROM flows f
LEFT JOIN flows back ON back.month = f.month AND back.from_city = f.to_city AND back.to_city = f.from_city
