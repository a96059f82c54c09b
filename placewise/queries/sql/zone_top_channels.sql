WITH joiners AS (
    SELECT strftime(date, '%Y-%m') AS month, zone_id, channel_id, user_id
    FROM log_events
    WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel_id IS NOT NULL
)
SELECT month, zone_id,
       CAST(row_number() OVER (PARTITION BY month, zone_id ORDER BY subscribers DESC, channel_id) AS INTEGER) AS rank,
       channel_id, subscribers, subscribers / everywhere AS local_share
FROM (SELECT month, zone_id, channel_id, count(DISTINCT user_id) AS subscribers FROM joiners GROUP BY ALL)
JOIN (SELECT month, channel_id, count(DISTINCT user_id) AS everywhere FROM joiners GROUP BY ALL) USING (month, channel_id)
QUALIFY rank <= 5
