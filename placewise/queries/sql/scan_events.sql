SELECT event_type, event.message_id, event.message_from, event.message_to, event.datetime, event.message_ts,
       event.message, event.reaction_from, event."user" AS subscription_user, event.subscription_channel,
       lat, lon, date
FROM social_events
