SELECT user_id, trip_id, city, timezone FROM user_stays LEFT JOIN city_timezones USING (city)
