SELECT message_id, load_date, message_from, message_to, message, lat, lon, date
FROM all_rows
WHERE load_date IS NOT NULL AND event_type = 'message' AND message_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY message_id
    ORDER BY load_date, message_from NULLS FIRST, message_to NULLS FIRST, message NULLS FIRST, lat NULLS FIRST,
             lon NULLS FIRST, date
) = 1
