SELECT DISTINCT m.message_id, m.user_id AS author_id, m.event_datetime AS message_time, r.user_id AS reactor_id,
       r.event_datetime AS reaction_time
FROM log_rows m
JOIN log_rows r ON r.message_id = m.message_id
WHERE m.event_type = 'message' AND r.event_type = 'reaction' AND m.user_id IS NOT NULL AND r.user_id IS NOT NULL
  AND r.event_datetime BETWEEN m.event_datetime AND m.event_datetime + INTERVAL 24 HOUR
