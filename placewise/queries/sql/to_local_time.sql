SELECT message_id, event_datetime, city_timezone, timezone(city_timezone, timezone('UTC', event_datetime)) AS local_time
FROM log_messages
