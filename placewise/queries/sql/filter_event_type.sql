SELECT * FROM scan_events WHERE event_type = 'message'
