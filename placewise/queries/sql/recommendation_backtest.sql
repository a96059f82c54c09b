SELECT zone_id, recommended, count(*) AS pairs, count(*) FILTER (s.connected) AS connected,
       avg(CAST(s.connected AS INTEGER)) AS connect_rate
FROM past_strangers s
GROUP BY zone_id, recommended
