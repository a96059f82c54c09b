SELECT user_id, TIMESTAMP '2022-12-29 02:00:00' AS processed_dttm,
       timezone(coalesce(city_timezone, 'UTC'), timezone('UTC', processed_dttm)) AS local_time
FROM last_location
