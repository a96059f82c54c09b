SELECT id, place, TRY_CAST(replace(lat, ',', '.') AS DOUBLE) AS lat, TRY_CAST(replace(lng, ',', '.') AS DOUBLE) AS lng
FROM places
