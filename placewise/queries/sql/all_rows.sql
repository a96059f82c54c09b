-- The log and the deliveries, flat, with each row's user and time. Rows of the log have no load_date.
SELECT event_type, event.message_id, event.message_from, event.message_to, event.message, event.datetime,
       event.message_ts, CAST(event.subscription_channel AS VARCHAR) AS channel_id, lat, lon, date, load_date,
       CASE event_type
           WHEN 'message' THEN CAST(event.message_from AS VARCHAR)
           WHEN 'reaction' THEN event.reaction_from
           WHEN 'subscription' THEN event."user"
       END AS user_id,
       CASE WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN TRY_CAST(stated AS TIMESTAMP) END AS event_datetime,
       coalesce(event_type IN ('message', 'reaction', 'subscription'), false) AS is_known,
       coalesce(isfinite(lat) AND isfinite(lon), false) AS is_located
FROM (
    SELECT *, coalesce(event.datetime, event.message_ts) AS stated
    FROM (SELECT * FROM social_events UNION ALL BY NAME SELECT * FROM event_deliveries)
)
