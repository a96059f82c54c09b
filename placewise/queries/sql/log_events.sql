SELECT * EXCLUDE (precedence) FROM log_messages
UNION ALL
SELECT * FROM zoned_rows WHERE load_date IS NULL AND event_type <> 'message'
