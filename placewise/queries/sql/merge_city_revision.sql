WITH split AS (
    SELECT line_no, list_transform(
               regexp_extract_all(line || ';', '("[^"]*"|[^;]*);', 1), lambda field: regexp_replace(field, '^"(.*)"$', '\1')
           ) AS fields
    FROM city_revision_lines
), typed AS (
    SELECT line_no, TRY_CAST(fields[1] AS BIGINT) AS id, fields[2] AS city,
           TRY_CAST(replace(fields[3], ',', '.') AS DOUBLE) AS lat, TRY_CAST(replace(fields[4], ',', '.') AS DOUBLE) AS lng
    FROM split
    WHERE len(fields) = 4 AND regexp_full_match(fields[1], '[0-9]+')
), revised AS (
    SELECT id, city, lat, lng
    FROM typed
    WHERE id IS NOT NULL AND city <> '' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
), merged AS (
    SELECT * FROM revised
    UNION ALL
    SELECT id, city, lat, lng FROM city_dimension WHERE id NOT IN (SELECT id FROM revised)
)
SELECT m.*, z.timezone,
       CASE WHEN c.id IS NULL THEN 'inserted'
            WHEN m.city = c.city AND m.lat = c.lat AND m.lng = c.lng THEN 'unchanged' ELSE 'updated' END AS change
FROM merged m
LEFT JOIN city_timezones z ON z.city = m.city
LEFT JOIN city_dimension c ON c.id = m.id
