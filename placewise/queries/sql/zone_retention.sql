WITH members AS (
    SELECT user_id, zone_id, date AS first_date,
           unnest(generate_series(0, date_diff('month', date, (SELECT max(date) FROM sent_messages)))) AS age
    FROM sent_messages WHERE message_no = 1
), visits AS (
    SELECT DISTINCT user_id, zone_id, date_trunc('month', date) AS month FROM sent_messages
)
SELECT strftime(m.first_date, '%Y-%m') AS cohort_month, m.zone_id, CAST(m.age AS INTEGER) AS months_since,
       count(DISTINCT m.user_id) AS cohort_users, count(DISTINCT v.user_id) AS active_users,
       count(DISTINCT v.user_id) FILTER (v.zone_id = m.zone_id) AS local_users, active_users / cohort_users AS retention
FROM members m
LEFT JOIN visits v ON v.user_id = m.user_id AND v.month = date_trunc('month', m.first_date) + to_months(m.age)
GROUP BY cohort_month, m.zone_id, m.age
