SELECT location_id, locality AS city, name AS station_name, parameter, measurement_date,
    s.latitude, s.longitude, avg(value_normalized) AS avg_value, min(value_normalized) AS min_value,
    max(value_normalized) AS max_value, count(*) AS reading_count,
    count(DISTINCT measurement_hour) AS hours_with_readings
FROM {{build_staging}} s LEFT JOIN raw_locations USING (location_id)
GROUP BY ALL
