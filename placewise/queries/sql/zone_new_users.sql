SELECT *, CAST(sum(new_users) OVER (PARTITION BY zone_id ORDER BY week_start) AS BIGINT) AS total_users
FROM (
    SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, zone_id, count(*) AS new_users
    FROM sent_messages WHERE message_no = 1 GROUP BY ALL
)
