SELECT w.is_after, w.period AS week, w.zone_id, w.messages AS week_message, w.reactions AS week_reaction,
       w.subscriptions AS week_subscription, w.senders AS week_user, w.month, m.messages AS month_message,
       m.reactions AS month_reaction, m.subscriptions AS month_subscription, m.senders AS month_user
FROM (
    SELECT *, min(first_month) OVER (PARTITION BY is_after, period) AS month
    FROM period_versions WHERE grain = 'week' AND messages > 0
) w
LEFT JOIN period_versions m ON m.is_after = w.is_after AND m.period = w.month AND m.zone_id = w.zone_id
