-- Every located copy of a user's messages; the highest newness is their position.
SELECT *, row_number() OVER (
           PARTITION BY user_id ORDER BY event_datetime NULLS FIRST, message_id NULLS FIRST, lat, lon
       ) AS newness
FROM zoned_rows
WHERE event_type = 'message' AND user_id IS NOT NULL
