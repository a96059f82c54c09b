SELECT grain, period, zone_id, count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions, count(*) FILTER (event_type = 'subscription') AS subscriptions,
       count(DISTINCT user_id) FILTER (event_type = 'message') AS senders, count(DISTINCT user_id) AS active_users
FROM (
    SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
           unnest([strftime(date, '%Y-%m-%d'), strftime(date, '%G-W%V'), strftime(date, '%Y-%m'), 'all']) AS period
    FROM geo_events
)
GROUP BY GROUPING SETS ((grain, period, zone_id), (grain, period))
