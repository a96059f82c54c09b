SELECT user_id, contact_id, count(DISTINCT [message_id]) FILTER (is_sent) AS sent,
       count(DISTINCT [message_id]) FILTER (NOT is_sent) AS received,
       bool_or(is_sent) AND bool_or(NOT is_sent) AS two_way, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT sender AS user_id, recipient AS contact_id, message_id, date, true AS is_sent FROM project_direct_messages
    UNION ALL
    SELECT recipient, sender, message_id, date, false FROM project_direct_messages
)
GROUP BY user_id, contact_id
