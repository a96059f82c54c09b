-- The geocoded layer before and after the deliveries.
SELECT false AS is_after, * FROM geo_events
UNION ALL
SELECT true, * FROM merge_geo_events
