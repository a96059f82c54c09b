WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM distinct_edges QUALIFY size >= 5
)
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM held a
JOIN held b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING jaccard >= 0.5
