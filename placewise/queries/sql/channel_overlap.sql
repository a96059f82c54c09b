WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS size FROM distinct_edges
)
SELECT a.channel_id AS channel_left, b.channel_id AS channel_right, a.size AS left_users, b.size AS right_users,
       count(*) AS common_users, count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT user_id) FROM audiences) / (a.size * b.size) AS lift
FROM audiences a
JOIN audiences b ON a.user_id = b.user_id AND a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.size, b.size
HAVING count(*) >= 3
