SELECT user_id AS sender, CAST(message_to AS VARCHAR) AS recipient, message_id, date, load_date,
       least(sender, recipient) AS user_left, greatest(sender, recipient) AS user_right
FROM all_rows
WHERE event_type = 'message' AND message_from <> message_to
