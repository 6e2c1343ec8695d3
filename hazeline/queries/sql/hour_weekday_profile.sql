SELECT locality AS city, parameter, dayofweek(hour_start) + 1 AS day_of_week,
    hour(hour_start) AS measurement_hour, avg(level) AS mean_value, count(*) AS station_hours
FROM {{hourly_means}} JOIN raw_locations USING (location_id)
WHERE locality IS NOT NULL
GROUP BY ALL
