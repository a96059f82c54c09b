-- Of any copies of one message id, the one with the lowest precedence is the message.
SELECT *, row_number() OVER (
           PARTITION BY message_id
           ORDER BY distance_km, zone_id, date, event_datetime NULLS FIRST, user_id NULLS FIRST, lat, lon,
                    message_to NULLS FIRST, message NULLS FIRST
       ) AS precedence
FROM zoned_rows
WHERE event_type = 'message'
