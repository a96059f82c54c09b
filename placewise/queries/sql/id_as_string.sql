SELECT CAST(message_from AS VARCHAR) AS message_from, CAST(message_to AS VARCHAR) AS message_to,
       CAST(subscription_channel AS VARCHAR) AS subscription_channel
FROM scan_events
