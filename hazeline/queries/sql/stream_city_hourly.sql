SELECT city, parameter, date_trunc('hour', measurement_datetime) AS hour_start,
    count(*) AS readings, avg(value_normalized) AS mean_value, max(value_normalized) AS max_value
FROM (
    SELECT DISTINCT city, parameter, location_id, sensors_id, measurement_datetime, value,
        value_normalized
    FROM {{stream_clean_readings}}
    WHERE city IS NOT NULL
)
GROUP BY ALL
