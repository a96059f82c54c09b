SELECT is_after, grain,
       CASE grain WHEN 'week' THEN strftime(date, '%Y-W%V') ELSE strftime(date, '%Y-%m') END AS period, zone_id,
       count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions,
       count(DISTINCT user_id) FILTER (event_type = 'message') AS senders,
       min(strftime(date, '%Y-%m')) FILTER (event_type = 'message') AS first_month
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM layer_versions)
GROUP BY ALL
