SELECT event_type, date, strftime(date, '%Y-%m') AS month FROM social_events
