SELECT strftime(m.date, '%Y-%m') AS month, m.zone_id AS from_zone_id, w.zone_id AS to_zone_id, count(*) AS messages,
       count(DISTINCT m.user_id) AS senders, count(DISTINCT m.recipient) AS recipients
FROM (SELECT *, CAST(message_to AS VARCHAR) AS recipient FROM log_messages WHERE message_from <> message_to) m
ASOF LEFT JOIN whereabouts w ON m.recipient = w.user_id AND m.event_datetime >= w.event_datetime
GROUP BY ALL
