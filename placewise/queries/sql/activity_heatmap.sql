SELECT cells_per_degree, cell_y, cell_x, count(*) AS events, count(DISTINCT user_id) AS users,
       first(zone_id ORDER BY zone_rows DESC, zone_id) AS main_zone_id
FROM (
    SELECT *, CAST(floor(lat * cells_per_degree) AS INTEGER) AS cell_y, CAST(floor(lon * cells_per_degree) AS INTEGER) AS cell_x,
           count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, zone_id) AS zone_rows
    FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM geo_events WHERE abs(lat) <= 90 AND abs(lon) <= 180)
)
GROUP BY cells_per_degree, cell_y, cell_x
