SELECT * REPLACE (
           coalesce(month_message, 0) AS month_message, coalesce(month_reaction, 0) AS month_reaction,
           coalesce(month_subscription, 0) AS month_subscription, coalesce(month_user, 0) AS month_user
       )
FROM unfilled_zone_mart_versions
