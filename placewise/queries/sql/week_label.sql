SELECT event_type, date, strftime(date, '%Y-W%V') AS week, strftime(date, '%G-W%V') AS iso_week FROM social_events
