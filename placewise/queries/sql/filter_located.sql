SELECT * FROM scan_events WHERE isfinite(lat) AND isfinite(lon)
